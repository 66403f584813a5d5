"""Enrich ports with billing, rival coverage, rollout state and registry data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.rules import commercial_flag, free_month_flag, line_state
from fibrescout.operators.joins import lookup_join, skew_join
from fibrescout.plans.inventory import (
    ADDRESS_COLUMN,
    LINE_COLUMN,
    UNIT_COLUMN,
    rename_to_port_site_key,
)
from fibrescout.plans.projects import get_project_states
from fibrescout.plans.registry import get_registered_sites
from fibrescout.plans.rivals import get_distinct_rival_reports
from fibrescout.plans.subscriptions import aggregate_line_products
from fibrescout.vocabulary import FREE_MONTH_RIVALS


def join_port_lookup(ports: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup to ports on line, address or project.

    Two key values are inherently skewed and are salted: the empty line shared by all vacant ports, and the
    null shared by all unparseable ids. A line can have any number of holders, whereas matches per address
    (rival flag combinations) and per project (states and dates) are bounded.
    """
    if join_key == LINE_COLUMN:
        return lookup_join(
            ports,
            lookup,
            join_key,
            hot=f"{LINE_COLUMN} = ''",
            spread_by=[LINE_COLUMN, ADDRESS_COLUMN, UNIT_COLUMN],
        )
    return lookup_join(
        ports,
        lookup,
        join_key,
        spread_by=[LINE_COLUMN, ADDRESS_COLUMN, UNIT_COLUMN],
        few_per_key=True,
    )


def with_subscriptions(ports: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Left-join aggregated subscriptions, producing one row per port and line holder."""
    return join_port_lookup(
        ports,
        aggregate_line_products(subscriptions).withColumnRenamed(
            "service_id", LINE_COLUMN
        ),
        LINE_COLUMN,
    )


def with_rivals(
    ports: DataFrame,
    rivals: DataFrame,
    free_month_rivals: Sequence[str] = FREE_MONTH_RIVALS,
) -> DataFrame:
    """Left-join rival reports on address, one row per port and report. Unmatched ports get null flags, not 0."""
    reports = _cast_to_port_key(
        get_distinct_rival_reports(rivals), "id_direccion", ADDRESS_COLUMN
    )
    return join_port_lookup(ports, reports, ADDRESS_COLUMN).withColumn(
        "mes_gratis", free_month_flag(free_month_rivals)
    )


def with_projects(
    ports: DataFrame, projects: DataFrame, process_date: date
) -> DataFrame:
    """Left-join rollout projects, producing one row per port and project state."""
    states = _cast_to_port_key(
        get_project_states(projects, process_date).distinct(), "identificador", "idavba"
    )
    return join_port_lookup(ports, states, "idavba")


def _cast_to_port_key(lookup: DataFrame, lookup_key: str, port_key: str) -> DataFrame:
    """Cast a 64-bit lookup id to a 32-bit port key. Ids that overflow cannot match a port and become null."""
    return lookup.withColumn(port_key, F.col(lookup_key).try_cast("int")).drop(
        lookup_key
    )


def enrich_ports(
    ports: DataFrame,
    subscriptions: DataFrame,
    rivals: DataFrame,
    projects: DataFrame,
    process_date: date,
    *,
    free_month_rivals: Sequence[str] = FREE_MONTH_RIVALS,
    blank_line_is_vacant: bool = False,
) -> DataFrame:
    """Join projects, rivals and subscriptions to ports and add the line state.

    The lookups are deduplicated, so distinct input stays distinct.
    """
    enriched = (
        ports.transform(with_projects, projects, process_date)
        .transform(with_rivals, rivals, free_month_rivals)
        .transform(with_subscriptions, subscriptions)
    )
    state = line_state(
        F.col(LINE_COLUMN), F.col("vacancia"), blank_line_is_vacant=blank_line_is_vacant
    )
    return enriched.withColumn("estado_fibra", state)


def with_registration(ports: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a ``registered`` flag for ports whose site is in the registry, without dropping or duplicating rows."""
    sites = rename_to_port_site_key(get_registered_sites(registry)).withColumn(
        "registered", F.lit(True)
    )
    return skew_join(ports, sites, [ADDRESS_COLUMN, UNIT_COLUMN], "left").fillna(
        {"registered": False}
    )


def classify_ports(
    ports: DataFrame, registry: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Classify ports as commercial or residential, with one row per port and line holder."""
    return with_subscriptions(with_registration(ports, registry), subscriptions).select(
        ADDRESS_COLUMN,
        UNIT_COLUMN,
        LINE_COLUMN,
        "rut_contratado",
        "segmento_contratado",
        "registered",
        commercial_flag(F.col("registered"), F.col("segmento_contratado")).alias(
            "direccion_comercial"
        ),
    )

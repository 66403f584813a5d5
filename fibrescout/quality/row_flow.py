"""Audit row loss and join fan-out in the prospect table pipeline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import (
    select_holdings,
    select_legal_names,
    select_segments,
    select_sales_staff,
    filter_target_segments,
)
from fibrescout.plans.inventory import (
    ADDRESS_COLUMN,
    LINE_COLUMN,
    UNIT_COLUMN,
    rename_to_port_site_key,
    deduplicate_ports,
    parse_ports,
)
from fibrescout.plans.projects import get_project_states
from fibrescout.plans.registry import with_registry_keys
from fibrescout.plans.rivals import get_distinct_rival_reports
from fibrescout.plans.subscriptions import HOLDER_KEY, get_active_subscriptions
from fibrescout.sources.base import Inputs
from fibrescout.vocabulary import SITE_KEY

_FUNNEL_STEPS = (
    "snapshot_rows",
    "null_line_rows",
    "kept_rows",
    "registered_rows",
    "targeted_rows",
    "footprint_rows",
)


def measure_lookup_fanout(
    subscriptions: DataFrame,
    rivals: DataFrame,
    projects: DataFrame,
    segments: DataFrame,
    legal_names: DataFrame,
    portfolio: DataFrame,
    holdings: DataFrame,
    process_date: date,
) -> DataFrame:
    """Return the keys in each lookup that have conflicting rows and therefore cause join fan-out."""
    counts_by_lookup = {
        **_count_port_lookup_variants(subscriptions, rivals, projects, process_date),
        "segments": _count_variants_per_key(select_segments(segments), "rut"),
        **_count_company_lookup_variants(legal_names, portfolio, holdings),
    }
    return union_by_name(
        variant_counts.selectExpr(
            f"'{name}' AS lookup", "CAST(join_key AS STRING)", "variants"
        )
        for name, variant_counts in counts_by_lookup.items()
    ).filter("variants > 1")


def build_district_funnel(inputs: Inputs, process_date: date) -> DataFrame:
    """Count the ports remaining after each step of the daily job and the resulting prospect rows, per district.

    The prospect table is not built. A port's output row count is the product of its match counts in each
    lookup, so the funnel stays cheap even when conflicting lookup rows would cause heavy fan-out.
    """
    ports = parse_ports(inputs.inventory)
    published_counts = count_published_rows(
        deduplicate_ports(ports), inputs, process_date, "comuna"
    )
    snapshot_counts = ports.selectExpr(
        "comuna", "1 AS snapshot_rows", f"int({LINE_COLUMN} IS NULL) AS null_line_rows"
    )
    return (
        union_by_name([snapshot_counts, published_counts])
        .groupBy("comuna")
        .agg(*(F.coalesce(F.sum(step), F.lit(0)).alias(step) for step in _FUNNEL_STEPS))
    )


def count_published_rows(
    ports: DataFrame, inputs: Inputs, process_date: date, *group_cols: str
) -> DataFrame:
    """Count the prospect rows that deduplicated ports produce, grouped by project and ``group_cols``.

    Of the ``kept_rows``, ``registered_rows`` are at a company site and ``targeted_rows`` are at a target
    company site. ``footprint_rows`` is the output row count after join fan-out.
    """
    joined_ports = skew_join(
        ports,
        rename_to_port_site_key(_count_profiles_per_site(inputs)),
        [ADDRESS_COLUMN, UNIT_COLUMN],
        "left",
    )
    counts_by_lookup = _count_port_lookup_variants(
        inputs.subscriptions, inputs.rivals, inputs.projects, process_date
    )
    for name, key, hot_key_condition in (
        ("subscriptions", LINE_COLUMN, f"{LINE_COLUMN} = ''"),
        ("competitors", ADDRESS_COLUMN, None),
    ):
        variant_counts = counts_by_lookup[name].withColumnRenamed("join_key", key)
        joined_ports = _apply_fanout(
            skew_join(
                joined_ports,
                variant_counts,
                [key],
                "left",
                hot=hot_key_condition,
                spread_by=[ADDRESS_COLUMN, UNIT_COLUMN],
            )
        )

    # All ports in a project have the same fan-out in the project lookup, so aggregate before joining it.
    per_project = joined_ports.groupBy(
        *group_cols, F.col("idavba").alias("join_key")
    ).agg(
        F.count("*").alias("kept_rows"),
        F.count("copies").alias("registered_rows"),
        F.count_if(F.col("copies") > 0).alias("targeted_rows"),
        F.sum("copies").alias("copies"),
    )
    published_counts = _apply_fanout(
        per_project.join(counts_by_lookup["projects"], "join_key", "left")
    )
    return published_counts.withColumnRenamed("copies", "footprint_rows").drop(
        "join_key"
    )


def _count_profiles_per_site(inputs: Inputs) -> DataFrame:
    """Count target company profile rows per registered site, with 0 for sites that have none."""
    companies = _count_variants_per_key(
        filter_target_segments(inputs.segments), "rut"
    ).withColumnRenamed("variants", "copies")
    for variant_counts in _count_company_lookup_variants(
        inputs.legal_names, inputs.portfolio, inputs.holdings
    ).values():
        companies = _apply_fanout(companies.join(variant_counts, "join_key", "left"))
    company_sites = (
        with_registry_keys(inputs.registry)
        .select("rut", *SITE_KEY)
        .dropna(subset=SITE_KEY)
        .distinct()
    )
    joined = skew_join(
        company_sites, companies.withColumnRenamed("join_key", "rut"), ["rut"], "left"
    )
    return joined.groupBy(*SITE_KEY).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("copies")
    )


def _apply_fanout(joined: DataFrame) -> DataFrame:
    """Multiply ``copies`` by a lookup's ``variants``. Unmatched rows use a factor of 1, as in a left join."""
    return joined.withColumn("copies", F.expr("copies * coalesce(variants, 1)")).drop(
        "variants"
    )


def _count_port_lookup_variants(
    subscriptions: DataFrame, rivals: DataFrame, projects: DataFrame, process_date: date
) -> dict[str, DataFrame]:
    return {
        "subscriptions": _count_variants_per_key(
            get_active_subscriptions(subscriptions).select(*HOLDER_KEY), "service_id"
        ),
        "competitors": _count_variants_per_key(
            get_distinct_rival_reports(rivals), "id_direccion"
        ),
        "projects": _count_variants_per_key(
            get_project_states(projects, process_date), "identificador"
        ),
    }


def _count_company_lookup_variants(
    legal_names: DataFrame, portfolio: DataFrame, holdings: DataFrame
) -> dict[str, DataFrame]:
    return {
        "legal_names": _count_variants_per_key(select_legal_names(legal_names), "rut"),
        "portfolio": _count_variants_per_key(select_sales_staff(portfolio), "rut"),
        "holdings": _count_variants_per_key(select_holdings(holdings), "rut"),
    }


def _count_variants_per_key(lookup: DataFrame, key: str) -> DataFrame:
    """Count the distinct lookup rows for each non-null ``join_key``."""
    distinct_rows = lookup.filter(F.isnotnull(key)).distinct()
    return distinct_rows.groupBy(F.col(key).alias("join_key")).agg(
        F.count("*").alias("variants")
    )

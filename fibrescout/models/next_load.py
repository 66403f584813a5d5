"""Point-in-time features and labels for predicting site uptake and line churn by the next load."""

import calendar
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.parsing import read_integer
from fibrescout.functions.rules import load_month, weeks_since
from fibrescout.models.examples import Examples
from fibrescout.operators.joins import skew_join
from fibrescout.operators.timeline import (
    get_latest_month_as_of,
    collect_periods,
    with_next_value,
)
from fibrescout.plans.projects import get_latest_releases
from fibrescout.plans.registry import get_registered_sites
from fibrescout.plans.rivals import aggregate_rivals_by_address
from fibrescout.plans.sites import get_valid_ports, compute_site_states
from fibrescout.plans.subscriptions import get_active_subscriptions
from fibrescout.vocabulary import (
    AVAILABLE,
    BUSINESS_HOLDER_SEGMENTS,
    FREE_MONTH_RIVALS,
    OCCUPIED,
    RIVAL_COLUMNS,
    SITE_KEY,
    UNKNOWN,
)

# Sales are highest in a project's first six months.
_NEW_PROJECT_WEEKS = 26

# Minimum speed of a premium plan, in Mbps.
_FAST_MBPS = 500


def uptake_examples(
    inventory: DataFrame, registry: DataFrame, rivals: DataFrame, projects: DataFrame
) -> Examples:
    """Build examples from each snapshot's vacant sites, labelled by whether they are occupied in the next."""
    snapshots = collect_periods(inventory, "load_date")
    state = F.col("estado_fibra")
    states = compute_site_states(inventory, "load_date").withColumns(
        {"period": F.col("load_date"), "occupied": state.eqNullSafe(OCCUPIED)}
    )
    vacant = with_next_value(states, snapshots, SITE_KEY, "occupied").filter(
        "NOT occupied"
    )

    examples = _with_rivals(
        vacant, rivals, {snapshot: snapshot for snapshot in snapshots}
    )
    examples = skew_join(
        examples,
        get_registered_sites(registry).withColumn("listed", F.lit(True)),
        SITE_KEY,
        "left",
    )
    examples = skew_join(examples, get_latest_releases(projects), ["idavba"], "left")
    project_age = weeks_since("fecha_liberacion", "period")
    features = {
        "has_capacity": state == AVAILABLE,
        "capacity_unknown": state == UNKNOWN,
        "has_company": F.col("listed"),
        "rivals": _count_rivals(RIVAL_COLUMNS),
        "project_planned": project_age < 0,
        "project_new": project_age.between(0, _NEW_PROJECT_WEEKS),
    }
    return Examples(
        examples, SITE_KEY, snapshots, features, outcome=F.col("next_value")
    )


def churn_examples(
    inventory: DataFrame, subscriptions: DataFrame, rivals: DataFrame
) -> Examples:
    """Build examples from each month's active lines, labelled by whether they have churned by the next."""
    months = collect_periods(subscriptions, load_month())
    month_ends = {
        month: month.replace(day=calendar.monthrange(month.year, month.month)[1])
        for month in months
    }
    speed_mbps = read_integer(F.substring_index("pba_dw_speed", " ", 1))
    active = (
        get_active_subscriptions(subscriptions)
        .filter("service_id <> ''")
        .groupBy(F.col("service_id").alias("line"), load_month("period"))
        .agg(
            F.count_distinct("main_product_family").alias("products"),
            F.max(speed_mbps).alias("speed"),
            F.bool_or(
                F.col("segmento_contratado").isin(*BUSINESS_HOLDER_SEGMENTS)
            ).alias("business"),
        )
    )
    addresses = (
        get_valid_ports(
            get_latest_month_as_of(
                inventory.filter("osp_areatel <> ''"), "load_date", month_ends
            )
        )
        .groupBy("line", "period")
        .agg(F.min("address_id").alias("address_id"))
    )
    lines = with_next_value(active, months, ["line"], "products").join(
        addresses, ["line", "period"], "left"
    )
    features = {
        "two_products": F.col("products") >= 2,
        "three_products": F.col("products") >= 3,
        "has_internet": F.isnotnull("speed"),
        "fast": F.col("speed") >= _FAST_MBPS,
        "business_holder": F.col("business"),
        "targeted_rivals": _count_rivals(FREE_MONTH_RIVALS),
        "other_rivals": _count_rivals(
            rival for rival in RIVAL_COLUMNS if rival not in FREE_MONTH_RIVALS
        ),
    }
    examples = _with_rivals(lines, rivals, month_ends)
    return Examples(
        examples, ["line"], months, features, outcome=F.isnull("next_value")
    )


def _with_rivals(
    examples: DataFrame, rivals: DataFrame, cutoffs: Mapping[date, date]
) -> DataFrame:
    """Join the latest rival coverage at each example's address, as of its period's cutoff."""
    coverage = aggregate_rivals_by_address(
        get_latest_month_as_of(rivals, "load_date", cutoffs), "period"
    )
    return skew_join(examples, coverage, ["address_id", "period"], "left")


def _count_rivals(rivals: Iterable[str]) -> Column:
    return F.expr(" + ".join(rivals))

"""Change detection across network inventory snapshots. ``inventory`` contains all snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.rules import port_state
from fibrescout.functions.site_keys import pack_site, unpack_site
from fibrescout.operators.timeline import collect_periods, build_validity_periods
from fibrescout.plans.sites import get_valid_ports
from fibrescout.vocabulary import SITE_KEY


def compare_snapshots(
    inventory: DataFrame, before_date: date | None, after_date: date | None
) -> DataFrame:
    """Return the sites that were added or removed between two snapshots, or whose state or lines changed."""
    snapshot_dates = {"before": before_date, "after": after_date}
    line_aggs = []
    for snapshot, load_date in snapshot_dates.items():
        in_snapshot = F.col("load_date") == F.lit(load_date)
        line_aggs.append((F.count_if(in_snapshot) > 0).alias(snapshot))
        line_aggs.append(
            F.max(F.when(in_snapshot, F.col("osp_eqpt_disponibles"))).alias(
                f"free_{snapshot}"
            )
        )

    def aggregate_site_state(snapshot: str) -> Column:
        is_occupied = F.bool_or(F.col(snapshot) & F.isnotnull("line"))
        return F.when(
            F.bool_or(snapshot), port_state(is_occupied, F.max(f"free_{snapshot}"))
        ).alias(f"estado_{snapshot}")

    change_type = (
        F.when(~F.bool_or("before"), "added")
        .when(~F.bool_or("after"), "removed")
        .otherwise("changed")
    )
    return (
        get_valid_ports(
            inventory.filter(
                F.col("load_date").isin(*filter(None, snapshot_dates.values()))
            )
        )
        .groupBy(*SITE_KEY, "line")
        .agg(*line_aggs)
        .groupBy(*SITE_KEY)
        .agg(
            change_type.alias("change_type"),
            *map(aggregate_site_state, snapshot_dates),
            F.count_if(F.isnotnull("line") & ~F.col("before")).alias("lines_gained"),
            F.count_if(F.isnotnull("line") & ~F.col("after")).alias("lines_lost"),
        )
        .filter(
            "change_type <> 'changed' OR NOT estado_before <=> estado_after OR lines_gained + lines_lost > 0"
        )
    )


def line_periods(inventory: DataFrame) -> DataFrame:
    """Build validity periods for each line's site. A period ends when the line moves or is absent from a snapshot."""
    line_sites = (
        get_valid_ports(inventory.filter("osp_areatel <> ''"))
        .groupBy("line", F.col("load_date").alias("period"))
        .agg(F.min(pack_site(F.col("address_id"), F.col("unit_id"))).alias("site"))
    )
    periods = build_validity_periods(
        line_sites, collect_periods(inventory, "load_date"), "line", "site"
    )
    return periods.select(
        "line",
        "valid_from",
        "valid_to",
        *unpack_site(F.col("site")),
        F.col("periods").alias("snapshots"),
    )

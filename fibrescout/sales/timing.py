"""Time-sensitive sales leads: companies at sites with an upcoming fibre rollout or a disconnected line."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.joins import skew_join
from fibrescout.operators.timeline import collect_periods
from fibrescout.plans.projects import get_latest_releases
from fibrescout.plans.sites import compute_site_states
from fibrescout.vocabulary import AVAILABLE, OCCUPIED, SITE_KEY


def find_pre_release_leads(
    sites: DataFrame,
    target_sites: DataFrame,
    projects: DataFrame,
    process_date: date,
    days_ahead: int = 90,
) -> DataFrame:
    """Count unconnected sites per target company and project, for projects due within ``days_ahead`` days."""
    releases = get_latest_releases(projects).withColumn(
        "days_left", F.datediff("fecha_liberacion", F.lit(process_date))
    )
    unconnected_sites = sites.filter(~F.col("estado_fibra").eqNullSafe(OCCUPIED))
    upcoming_sites = skew_join(
        unconnected_sites,
        releases.filter(F.col("days_left").between(1, days_ahead)),
        ["idavba"],
    )
    return (
        skew_join(target_sites, upcoming_sites, SITE_KEY)
        .groupBy("rut", "segmento", "idavba", "fecha_liberacion", "days_left")
        .agg(F.count("*").alias("sites"))
    )


def find_disconnected_site_leads(
    inventory: DataFrame, target_sites: DataFrame
) -> DataFrame:
    """Find target companies at sites that were occupied in an earlier snapshot and are available in the latest."""
    latest_load_date = max(collect_periods(inventory, "load_date"), default=None)
    state = F.col("estado_fibra")
    load_date = F.col("load_date")
    disconnected_sites = (
        compute_site_states(inventory, "load_date")
        .groupBy(*SITE_KEY)
        .agg(
            F.max(F.when(state == OCCUPIED, load_date)).alias("last_occupied"),
            F.bool_or(
                (state == AVAILABLE) & (load_date == F.lit(latest_load_date))
            ).alias("available"),
        )
        .filter("available AND last_occupied IS NOT NULL")
    )
    return skew_join(target_sites, disconnected_sites, SITE_KEY).select(
        "rut", *SITE_KEY, "segmento", "last_occupied"
    )

"""Take-up and unmet demand reports for the built network.

``sites`` holds the site states. Each report uses them twice, so it materializes the columns it needs
to avoid a second scan of the inventory.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.rules import weeks_since
from fibrescout.operators.joins import skew_join
from fibrescout.plans.projects import get_latest_releases
from fibrescout.plans.sites import compute_site_states, get_target_sites
from fibrescout.storage import materialize
from fibrescout.vocabulary import AVAILABLE, OCCUPIED, SITE_KEY


def take_up_by_project(
    sites: DataFrame,
    registry: DataFrame,
    segments: DataFrame,
    projects: DataFrame,
    process_date: date,
) -> DataFrame:
    """Return each rollout project's take-up rate since release and its number of open prospects."""
    project_sites = materialize(
        sites.filter("idavba IS NOT NULL").select(*SITE_KEY, "idavba", "estado_fibra"),
        "sites",
    )
    state = F.col("estado_fibra")
    totals = project_sites.groupBy("idavba").agg(
        F.count("*").alias("sites"),
        F.count_if(state == OCCUPIED).alias("occupied_sites"),
        F.count_if(state == AVAILABLE).alias("available_sites"),
    )
    open_prospects = (
        skew_join(
            get_target_sites(registry, segments),
            project_sites.filter(state == AVAILABLE),
            SITE_KEY,
        )
        .groupBy("idavba")
        .agg(F.count_distinct("rut").alias("open_prospects"))
    )
    return (
        totals.join(open_prospects, "idavba", "left")
        .join(get_latest_releases(projects), "idavba", "left")
        .select(
            "idavba",
            "fecha_liberacion",
            weeks_since("fecha_liberacion", F.lit(process_date)).alias(
                "semanas_liberacion"
            ),
            "sites",
            "occupied_sites",
            "available_sites",
            (F.col("occupied_sites") / F.col("sites")).alias("take_up"),
            F.coalesce("open_prospects", F.lit(0)).alias("open_prospects"),
        )
    )


def demand_by_equipment(
    sites: DataFrame, registry: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the port shortfall for each equipment box with unconnected target companies.

    A box's capacity is repeated on each of its site rows, so it is aggregated with max rather than sum.
    """
    site_capacity = sites.select(*SITE_KEY, "equipment_id", "vacancia", "estado_fibra")
    served_sites = materialize(
        site_capacity.filter("equipment_id IS NOT NULL"), "sites"
    )
    equipment_totals = served_sites.groupBy("equipment_id").agg(
        F.count("*").alias("sites"),
        F.greatest(F.max("vacancia"), F.lit(0)).alias("free_ports"),
    )
    unconnected = served_sites.filter(~F.col("estado_fibra").eqNullSafe(OCCUPIED))
    unmet_demand = (
        skew_join(get_target_sites(registry, segments), unconnected, SITE_KEY)
        .groupBy("equipment_id")
        .agg(
            F.count_distinct(*SITE_KEY).alias("waiting_sites"),
            F.count_distinct("rut").alias("waiting_companies"),
        )
    )
    shortfall = F.greatest(
        F.col("waiting_sites") - F.col("free_ports"), F.lit(0)
    ).alias("shortfall")
    return equipment_totals.join(unmet_demand, "equipment_id").select(
        "equipment_id",
        "sites",
        "waiting_sites",
        "waiting_companies",
        "free_ports",
        shortfall,
    )


def take_up_by_cohort(inventory: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the take-up rate of each quarterly release cohort at every snapshot since release."""
    per_project = (
        compute_site_states(inventory, "load_date")
        .groupBy("idavba", "load_date")
        .agg(
            F.count("*").alias("sites"),
            F.count_if(F.col("estado_fibra") == OCCUPIED).alias("occupied_sites"),
        )
    )
    return (
        per_project.join(get_latest_releases(projects), "idavba")
        .filter("fecha_liberacion <= load_date")
        .groupBy(
            F.trunc("fecha_liberacion", "quarter").alias("release_quarter"), "load_date"
        )
        .agg(
            F.count("*").alias("projects"),
            *(F.sum(name).alias(name) for name in ("sites", "occupied_sites"))
        )
        .withColumn("take_up", F.col("occupied_sites") / F.col("sites"))
    )

"""Market coverage and rival overlap metrics. The ``sites`` argument holds the site states."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.grouping import rollup_members
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import get_target_companies
from fibrescout.plans.registry import get_company_sites, with_registry_keys
from fibrescout.plans.rivals import aggregate_rivals_by_address
from fibrescout.vocabulary import AVAILABLE, OCCUPIED, RIVAL_COLUMNS, SITE_KEY

# Territory hierarchy levels, from the top down, mapped to their registry columns.
_TERRITORY = {
    "region": "nombre_region",
    "provincia": "nombre_provincia",
    "comuna": "nombre_comuna",
}


def coverage_by_company(sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each company's sites with fibre, and those with fibre only elsewhere in the building."""
    states = sites.selectExpr(*SITE_KEY, "estado_fibra", "true AS covered")
    # Any non-null marker would work. Deriving it from the state lets both uses of the sites share one scan.
    buildings = sites.groupBy("address_id").agg(F.count("estado_fibra").alias("passed"))
    joined = skew_join(
        skew_join(get_company_sites(registry), states, SITE_KEY, "left"),
        buildings,
        ["address_id"],
        "left",
    )
    covered_sites = F.col("covered_sites")
    coverage = (
        F.when(covered_sites == F.col("sites"), "full")
        .when(covered_sites == 0, "none")
        .otherwise("partial")
    )
    return (
        joined.groupBy("rut")
        .agg(
            F.count("*").alias("sites"),
            F.count("covered").alias("covered_sites"),
            F.count_if(F.col("estado_fibra") == OCCUPIED).alias("occupied_sites"),
            F.count_if(F.col("estado_fibra") == AVAILABLE).alias("available_sites"),
            (F.count("passed") - F.count("covered")).alias("building_only_sites"),
        )
        .withColumn("coverage", coverage)
    )


def coverage_by_territory(
    sites: DataFrame, registry: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the share of target companies with at least one covered site, per district and every level above."""
    territory_cols = (
        F.upper(F.trim(column)).alias(level) for level, column in _TERRITORY.items()
    )
    entries = with_registry_keys(registry).select("rut", *SITE_KEY, *territory_cols)
    target_entries = skew_join(
        entries, get_target_companies(segments), ["rut"], "left_semi"
    )
    joined = skew_join(
        target_entries, sites.selectExpr(*SITE_KEY, "true AS covered"), SITE_KEY, "left"
    )
    conditions = {"companies": F.lit(True), "covered_companies": F.col("covered")}
    totals = rollup_members(joined, list(_TERRITORY), ["rut"], conditions)
    return totals.withColumn(
        "covered_share", F.col("covered_companies") / F.col("companies")
    )


def rival_overlaps(sites: DataFrame, rivals: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of rivals across the addresses in our network."""
    rival_presence = aggregate_rivals_by_address(rivals).join(
        sites.select("address_id").distinct(), "address_id"
    )
    pair_exprs = (
        f"struct('{a}' AS rival_a, '{b}' AS rival_b, count_if({a} = 1) AS a_addresses,"
        f" count_if({b} = 1) AS b_addresses, count_if({a} + {b} = 2) AS shared_addresses)"
        for a, b in combinations(sorted(RIVAL_COLUMNS), 2)
    )
    union_size = F.expr("a_addresses + b_addresses - shared_addresses")
    totals = rival_presence.agg(F.array(*map(F.expr, pair_exprs)).alias("pairs"))
    return totals.select(F.inline("pairs")).withColumn(
        "overlap", F.try_divide("shared_addresses", union_size)
    )

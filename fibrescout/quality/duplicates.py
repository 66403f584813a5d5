"""Audit data loss caused by port deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.functions.site_keys import concat_site_ids
from fibrescout.operators.joins import skew_join
from fibrescout.plans.enrichment import with_registration
from fibrescout.plans.inventory import (
    ADDRESS_COLUMN,
    LINE_COLUMN,
    UNIT_COLUMN,
    deduplicate_ports,
    dedup_sort_order,
)


def find_line_conflicts(ports: DataFrame, registry: DataFrame) -> DataFrame:
    """Find lines listed at multiple sites.

    ``loses_company`` is true when a line has a registered site but deduplication keeps an unregistered one.
    """
    occupied_ports = ports.filter(F.col(LINE_COLUMN) != "")
    line_site_counts = occupied_ports.groupBy(
        LINE_COLUMN, ADDRESS_COLUMN, UNIT_COLUMN
    ).agg(F.count("*").alias("copies"))
    deduplicated_ports = deduplicate_ports(occupied_ports).select(
        LINE_COLUMN,
        F.col(ADDRESS_COLUMN).alias("kept_address_id"),
        F.col(UNIT_COLUMN).alias("kept_unit_id"),
    )
    is_kept_site = (F.col(ADDRESS_COLUMN) == F.col("kept_address_id")) & (
        F.col(UNIT_COLUMN) == F.col("kept_unit_id")
    )
    is_registered = F.col("registered")
    return (
        skew_join(
            with_registration(line_site_counts, registry),
            deduplicated_ports,
            [LINE_COLUMN],
        )
        .groupBy(LINE_COLUMN)
        .agg(
            F.sum("copies").alias("listed_rows"),
            F.count_if(F.isnotnull(ADDRESS_COLUMN) & F.isnotnull(UNIT_COLUMN)).alias(
                "sites"
            ),
            F.count_if(is_registered).alias("registered_sites"),
            F.max("kept_address_id").alias("kept_address_id"),
            F.max("kept_unit_id").alias("kept_unit_id"),
            (
                F.bool_or(is_registered)
                & (F.count_if(is_registered & is_kept_site) == 0)
            ).alias("loses_company"),
        )
        .filter("sites > 1")
    )


def find_vacant_key_collisions(ports: DataFrame) -> DataFrame:
    """Find vacant sites whose concatenated ids collide. Only the site marked ``kept`` is published.

    A concatenated key can be split into two ids in only a few ways, which bounds the window partition size.
    """
    vacant_ports = ports.filter(F.col(LINE_COLUMN) == "").dropna(
        subset=[ADDRESS_COLUMN, UNIT_COLUMN]
    )
    sites = deduplicate_ports(vacant_ports, exact_site_key=True).withColumn(
        "vacant_key", concat_site_ids(F.col(ADDRESS_COLUMN), F.col(UNIT_COLUMN))
    )
    key_window = Window.partitionBy("vacant_key")
    return sites.select(
        "vacant_key",
        F.col(ADDRESS_COLUMN).alias("address_id"),
        F.col(UNIT_COLUMN).alias("unit_id"),
        F.count("*").over(key_window).alias("colliding_sites"),
        (F.row_number().over(key_window.orderBy(*dedup_sort_order())) == 1).alias(
            "kept"
        ),
    ).filter("colliding_sites > 1")

"""Approximate distinct company counts per territory, using stored, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions import tax_ids

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def store_district_sketches(registry: DataFrame, output_path: str) -> DataFrame:
    """Write one sketch of company IDs per district to a new directory and return the stored sketches."""
    sketches = (
        registry.filter("rut_cliente IS NOT NULL")
        .groupBy(
            F.col("nombre_region").alias("region"),
            F.col("nombre_comuna").alias("comuna"),
        )
        .agg(
            F.hll_sketch_agg(tax_ids.join_form("rut_cliente"), _REGISTER_BITS).alias(
                "sketch"
            )
        )
    )
    sketches.write.parquet(output_path)
    return registry.sparkSession.read.schema(sketches.schema).parquet(output_path)


def estimate_companies(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct companies per district (depth 2), per region (1) and overall (0)."""
    depth = (2 - F.grouping("region") - F.grouping("comuna")).cast("int")
    return (
        sketches.rollup("region", "comuna")
        .agg(
            depth.alias("depth"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies"),
        )
        .select("depth", "region", "comuna", "companies")
    )

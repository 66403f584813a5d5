"""Deterministic sampling with exact sample sizes."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are assigned to 2**12 buckets by the leading bits of their hash.
_RANGE_BITS = 12


def mark_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key: str,
    fraction: Fraction,
    seed: int,
    flag_col: str,
) -> DataFrame:
    """Set ``flag_col`` to true for exactly ``fraction`` of each stratum, rounded up.

    ``key`` must be unique, and neither it nor ``stratum_col`` may contain nulls.

    The rows with the lowest seeded key hashes are selected. To avoid sorting a whole stratum, rows are counted
    per hash bucket, and a row's rank is the row count of all lower buckets plus its rank within its own.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key)).withColumn(
        "_range", F.shiftright("_lot", 64 - _RANGE_BITS)
    )
    window = Window.partitionBy(stratum_col)
    bucket_size = F.col("count")
    # Use integer ceiling division so that floating-point error cannot add a row.
    sample_size = F.expr(
        f"(_total * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    )
    bucket_quotas = (
        hashed.groupBy(stratum_col, "_range")
        .count()
        .withColumn("_total", F.sum(bucket_size).over(window))
        .select(
            stratum_col,
            "_range",
            (
                sample_size
                - F.sum(bucket_size).over(window.orderBy("_range"))
                + bucket_size
            ).alias("_places"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(stratum_col, "_range").orderBy("_lot", key)
    )
    return hashed.join(bucket_quotas, [stratum_col, "_range"]).select(
        *df.columns, (rank <= F.col("_places")).alias(flag_col)
    )

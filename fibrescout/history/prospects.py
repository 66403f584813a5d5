"""Changes between two runs of the prospect table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.grouping import union_by_name
from fibrescout.plans.footprint import PROSPECT_KEY

# Excluded from the comparison because they change with the process date even if the source data does not.
_CALENDAR_COLUMNS = ("fecha_proceso", "semanas_liberacion")


def compare_runs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ``added``, ``removed`` or ``changed`` prospect, with its counts of added and removed rows."""
    compare_columns = [name for name in new_df.columns if name not in _CALENDAR_COLUMNS]
    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_type = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .otherwise("changed")
    )
    return (
        union_by_name(
            [
                old_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(*compare_columns)
        .agg(
            F.bool_or(~F.col("is_new")).alias("in_old"),
            F.bool_or("is_new").alias("in_new"),
        )
        .groupBy(*PROSPECT_KEY)
        .agg(
            change_type.alias("change_type"),
            F.count_if(~in_old).alias("rows_added"),
            F.count_if(~in_new).alias("rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
    )

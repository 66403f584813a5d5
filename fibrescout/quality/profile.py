"""Column profiling and frequent key detection for source tables."""

import math
from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.grouping import union_by_name
from fibrescout.sources.definitions import INVENTORY, REGISTRY, SUBSCRIPTIONS, Source

# The daily job's join and grouping keys, where placeholder values cause problems.
KEY_COLUMNS = {
    INVENTORY: ("id_direccion_xygo", "osp_areatel", "osp_idavba"),
    REGISTRY: ("rut_cliente", "id_direccion"),
    SUBSCRIPTIONS: ("service_id", "cnt_identification_doc_number"),
}

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def _unpivot_tables(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Unpivot to one row per cell, with a string ``value`` and a ``column`` index unique across all tables."""
    column_indices = count()

    def unpivot(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{next(column_indices)}, CAST(`{name}` AS STRING)" for name in df.columns
        )
        return df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (column, value)"
        )

    return union_by_name(map(unpivot, tables.values()))


def _decode_column_index(tables: Mapping[Source, DataFrame]) -> tuple[Column, Column]:
    """Return expressions that map a ``column`` index to its ``source`` and ``column_name``."""
    source_names = [source.name for source, df in tables.items() for _ in df.columns]
    column_names = [name for df in tables.values() for name in df.columns]
    return F.get(F.lit(source_names), "column").alias("source"), F.get(
        F.lit(column_names), "column"
    ).alias("column_name")


def profile_columns(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Compute exact counts of null, distinct, empty and space-padded values for every column.

    Each table is scanned once. Value counts are pre-aggregated on the map side, and the metrics are then
    computed over distinct values only.
    """
    value_counts = (
        _unpivot_tables(tables)
        .groupBy("column", "value")
        .agg(F.count("*").alias("cells"))
    )
    data_types = [data_type for df in tables.values() for _, data_type in df.dtypes]
    is_string = F.get(F.lit(data_types), "column") == "string"
    # Ensure that the columns of empty tables also appear in the output.
    all_columns = value_counts.sparkSession.range(len(data_types)).selectExpr(
        "int(id) AS column", "0L AS cells"
    )

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, cells, 0))")

    metrics = {
        "row_count": F.sum("cells"),
        "null_rows": count_rows_where("value IS NULL"),
        "distinct_values": F.count("value"),
        "empty_rows": F.when(is_string, count_rows_where("value = ''")),
        "padded_rows": F.when(is_string, count_rows_where("value <> trim(value)")),
        "max_length": F.when(is_string, F.max(F.length("value"))),
    }
    return (
        union_by_name([value_counts, all_columns])
        .groupBy("column")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*_decode_column_index(tables), *metrics)
    )


def find_frequent_keys(
    tables: Mapping[Source, DataFrame], min_fraction: float = 0.01
) -> DataFrame:
    """Find key values that occur in at least ``min_fraction`` of the rows, with their estimated row counts.

    Uses frequent-item sketches, so the data is scanned once and only the sketches are shuffled. The sketch error
    is below ``min_fraction / 8``, so a cutoff of ``0.75 * min_fraction`` returns every qualifying value
    and none with a frequency below ``min_fraction / 2``.
    """
    max_items_tracked = math.ceil(32 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    key_tables = {
        source: df.select(*KEY_COLUMNS[source]) for source, df in tables.items()
    }
    partial_sketches = (
        _unpivot_tables(key_tables)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("cells"),
        )
    )
    merged_sketches = partial_sketches.groupBy("column").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("cells").alias("cells"),
    )
    frequent_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "key_value", "row_count"
    )
    return (
        merged_sketches.select(
            *_decode_column_index(key_tables), "cells", frequent_items
        )
        .filter(F.col("row_count") >= F.col("cells") * (0.75 * min_fraction))
        .drop("cells")
    )

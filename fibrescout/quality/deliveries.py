"""Check source load completeness and report which partitions a run reads."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibrescout import storage
from fibrescout.functions.rules import load_month
from fibrescout.operators.grouping import union_by_name
from fibrescout.session import run_concurrently
from fibrescout.sources.definitions import (
    ALL_SOURCES,
    MissingLoadError,
    LoadSelection,
    Source,
)
from fibrescout.sources.folders import FolderSources


def build_slice_manifest(sources: FolderSources, process_date: date) -> DataFrame:
    """List the partition a run reads from each source, with its row count and the age of its latest load.

    A missing load is reported with a row count of 0. A missing column raises an error, as it would in the run.
    """

    def summarize_source(source: Source) -> DataFrame:
        try:
            slice_name = sources.current_slice(source, process_date)
            df = sources.read_slice(source, slice_name)
        except MissingLoadError:
            slice_name, df = "", storage.create_empty_df(sources.spark, source.schema)
        has_load_date = source.is_dated and "load_date" in df.columns
        latest_load_date = (
            F.max("load_date") if has_load_date else F.lit(None).cast("date")
        )
        return df.agg(
            F.lit(source.name).alias("source"),
            F.when(F.count("*") > 0, F.lit(slice_name or None).cast("string")).alias(
                "slice"
            ),
            F.count("*").alias("row_count"),
            F.datediff(F.lit(process_date), latest_load_date).alias("age_days"),
        )

    return union_by_name(run_concurrently(sources.spark, summarize_source, ALL_SOURCES))


def check_load_completeness(
    tables: Mapping[Source, DataFrame], min_size_ratio: float = 0.5
) -> DataFrame:
    """Flag each dated load as ``suspect`` if its size relative to the previous load is below ``min_size_ratio``.

    Sizes are distinct row counts, so a duplicate delivery cannot mask missing data.
    """
    load_counts = union_by_name(
        _count_rows_per_load(source, df) for source, df in tables.items()
    )
    previous_size = F.lag("distinct_rows").over(
        Window.partitionBy("source").orderBy("period")
    )
    load_ratios = load_counts.withColumn(
        "size_ratio", F.col("distinct_rows") / previous_size
    )
    return load_ratios.withColumn(
        "suspect", F.coalesce(F.col("size_ratio") < min_size_ratio, F.lit(False))
    )


def _count_rows_per_load(source: Source, df: DataFrame) -> DataFrame:
    period = (
        F.col("load_date")
        if source.selection is LoadSelection.NEWEST_SNAPSHOT
        else load_month()
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.lit(source.name).alias("source"), period.alias("period"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )

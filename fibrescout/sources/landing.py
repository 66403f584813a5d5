"""Write flat source tables to the date-partitioned landing directories that the daily job reads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrescout import storage
from fibrescout.session import run_concurrently, with_settings
from fibrescout.sources.base import Sources
from fibrescout.sources.definitions import ALL_SOURCES, LoadSelection, Source
from fibrescout.sources.folders import FolderSources
from fibrescout.sources.tables import open_sources

# ORC chooses dictionary encoding from a column's first rows, then keeps each distinct string of a stripe on the heap.
# With it disabled, a task buffers one compressed stripe regardless of the cardinality of IDs and street names.
_ORC_OPTIONS = {"orc.dictionary.key.threshold": "0"}

# Each open file buffers a stripe or row group on the heap, which Spark neither tracks nor spills.
_BUFFER_OPTIONS = dict.fromkeys(("orc.stripe.size", "parquet.block.size"), 16 * 2**20)

# One open writer per output partition lets a task stream rows instead of buffering them to sort by partition.
# Once a task reaches this many writers, Spark falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def land_tables(
    store: Sources, root: str, *sources: Source, by_day: bool = False
) -> FolderSources:
    """Write the given sources (all nine by default) under ``root``. Fails if a source's output already exists."""
    landing_store = FolderSources(store.spark, root)
    run_concurrently(
        store.spark,
        lambda source: land(
            store.table(source), source, landing_store.location(source), by_day=by_day
        ),
        sources or ALL_SOURCES,
    )
    return landing_store


def land_in_scratch(
    store: Sources, *sources: Source, by_day: bool = False
) -> FolderSources:
    """Land the sources in a scratch directory that is deleted when the application exits."""
    return land_tables(
        store,
        storage.create_scratch_folder(store.spark, "sources"),
        *sources,
        by_day=by_day,
    )


def read_landed(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    process_date: date,
    *,
    by_day: bool = False,
) -> DataFrame:
    """Land one source table in a scratch directory and read back its current rows."""
    return land_in_scratch(
        open_sources(spark, data_dir), source, by_day=by_day
    ).current_rows(source, process_date)


def land(df: DataFrame, source: Source, path: str, *, by_day: bool = False) -> None:
    """Write each load of a source to its own directory, with values unchanged, in one pass and without a shuffle.

    ``by_day`` adds day partitions within each month, for sources that are delivered over several days.
    """
    partition_cols = {
        level: F.date_format("load_date", pattern)
        for level, pattern in _get_partition_levels(source, by_day).items()
    }
    if partition_cols:
        df = with_settings(df.withColumns(partition_cols), _CONCURRENT_WRITER_SETTINGS)
    writer = df.write.options(**_ORC_OPTIONS, **_BUFFER_OPTIONS)
    writer.save(path, source.file_format, partitionBy=list(partition_cols))
    if source.selection is LoadSelection.NEWEST_SNAPSHOT:
        for name in storage.list_subfolders(df.sparkSession, path):
            snapshot_name = name.removeprefix("snapshot=")
            storage.rename(df.sparkSession, f"{path}/{name}", f"{path}/{snapshot_name}")


def _get_partition_levels(source: Source, by_day: bool) -> dict[str, str]:
    """Map each partition column to its date format pattern."""
    if source.selection is LoadSelection.NEWEST_SNAPSHOT:
        return {"snapshot": "yyyyMMdd"}
    if not source.is_dated:
        return {}
    return {"year": "yyyy", "month": "MM"} | ({"day": "dd"} if by_day else {})

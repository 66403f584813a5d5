"""Sources stored as one Parquet table each, with loads identified by ``load_date``."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrescout.sources.base import Sources
from fibrescout.sources.definitions import LoadSelection, Source


class TableSources(Sources):
    """A store backed by ``<folder>/<source name>.parquet`` tables. A missing load reads as an empty DataFrame.

    A table's file listing is cached on first use, so all runs that share an instance see the same loads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[Source, DataFrame] = {}
        self._load_dates: dict[Source, list[date]] = {}

    def table(self, source: Source) -> DataFrame:
        """Read all loads of a source."""
        if source not in self._opened:
            self._opened[source] = source.conform(
                self.spark.read.parquet(f"{self.folder}/{source.name}.parquet")
            )
        return self._opened[source]

    def current_rows(self, source: Source, process_date: date) -> DataFrame:
        df = self.table(source)
        if source.selection is LoadSelection.WHOLE_TABLE:
            return df
        if source.selection is not LoadSelection.PROCESS_MONTH:
            process_date = max(self._loads(source), default=process_date)
        return _filter_by_load_date(df, *_get_load_date_range(source, process_date))

    def rows_known_on(self, source: Source, process_date: date) -> DataFrame | None:
        latest_date = max(
            (
                load_date
                for load_date in self._loads(source)
                if load_date <= process_date
            ),
            default=None,
        )
        if (
            latest_date is None
            or source.selection is LoadSelection.PROCESS_MONTH
            and latest_date < process_date.replace(day=1)
        ):
            return None
        start_date, _ = _get_load_date_range(source, latest_date)
        return _filter_by_load_date(self.table(source), start_date, latest_date)

    def _loads(self, source: Source) -> list[date]:
        """Collect and cache a source's distinct load dates. The result is small: at most one row per day."""
        if source not in self._load_dates:
            dates_df = self.table(source).select("load_date").dropna().distinct()
            self._load_dates[source] = [
                load_date for (load_date,) in dates_df.collect()
            ]
        return self._load_dates[source]


def open_sources(spark: SparkSession, store: Sources | str) -> Sources:
    """Return a ``Sources`` instance unchanged, or open a directory path as ``TableSources``."""
    return store if isinstance(store, Sources) else TableSources(spark, store)


def _get_load_date_range(source: Source, load_date: date) -> tuple[date, date]:
    """Return the inclusive date range of the load that contains ``load_date``."""
    if source.selection is LoadSelection.NEWEST_SNAPSHOT:
        return load_date, load_date
    _, last_day = calendar.monthrange(load_date.year, load_date.month)
    return load_date.replace(day=1), load_date.replace(day=last_day)


def _filter_by_load_date(df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter ``load_date`` with date literals to enable partition pruning and row group skipping."""
    return df.filter(
        F.col("load_date") == start
        if start == end
        else F.col("load_date").between(start, end)
    )

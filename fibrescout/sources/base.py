"""Common interface for reading the nine sources, independent of storage layout."""

from abc import ABC, abstractmethod
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fibrescout.session import run_concurrently
from fibrescout.sources.definitions import ALL_SOURCES, MissingLoadError, Source


class Inputs(NamedTuple):
    """The input DataFrames of a single run, one for each of the nine sources."""

    inventory: DataFrame
    registry: DataFrame
    subscriptions: DataFrame
    rivals: DataFrame
    projects: DataFrame
    segments: DataFrame
    legal_names: DataFrame
    portfolio: DataFrame
    holdings: DataFrame


class Sources(ABC):
    """Base class for stores that provide the nine sources."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, source: Source) -> DataFrame:
        """Read all loads of a source. For dated sources, ``load_date`` identifies the load."""

    @abstractmethod
    def current_rows(self, source: Source, process_date: date) -> DataFrame:
        """Read a source's current rows for a run. The latest load applies even if dated after ``process_date``."""

    @abstractmethod
    def rows_known_on(self, source: Source, process_date: date) -> DataFrame | None:
        """Read a dated source as of ``process_date``, or return ``None`` if no load was available."""

    def tables(self, *sources: Source) -> dict[Source, DataFrame]:
        """Read all loads of the given sources concurrently."""
        return dict(zip(sources, run_concurrently(self.spark, self.table, sources)))

    def current(self, process_date: date, *sources: Source) -> list[DataFrame]:
        """Read the current rows of the given sources concurrently."""
        return run_concurrently(
            self.spark, lambda source: self.current_rows(source, process_date), sources
        )

    def inputs(self, process_date: date) -> Inputs:
        """Read the current rows of all nine sources."""
        return Inputs(*self.current(process_date, *ALL_SOURCES))

    def known_on(self, process_date: date) -> dict[Source, DataFrame | None]:
        """Read all nine sources as of a date, with ``None`` for missing loads. Undated sources are read in full."""

        def read_as_of(source: Source) -> DataFrame | None:
            if source.is_dated:
                return self.rows_known_on(source, process_date)
            return self.current_rows(source, process_date)

        return dict(
            zip(ALL_SOURCES, run_concurrently(self.spark, read_as_of, ALL_SOURCES))
        )

    def inputs_known_on(self, process_date: date) -> Inputs:
        """Read all nine sources as of a date, raising ``MissingLoadError`` if any had no load."""
        dfs_by_source = self.known_on(process_date)
        if missing := [
            source.name for source, df in dfs_by_source.items() if df is None
        ]:
            raise MissingLoadError(
                f"No load of {', '.join(missing)} for {process_date}"
            )
        return Inputs(*dfs_by_source.values())

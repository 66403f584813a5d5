"""Named queries that land a source and read it back as the daily job would, one per directory layout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    PROJECTS,
    REGISTRY,
    SEGMENTS,
)
from fibrescout.sources.landing import read_landed
from fibrescout.vocabulary import REPORT_DATE


def scan_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the address registry from an unpartitioned ORC directory."""
    return read_landed(spark, data_dir, REGISTRY, REPORT_DATE)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rollout projects from an unpartitioned Parquet directory."""
    return read_landed(spark, data_dir, PROJECTS, REPORT_DATE)


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw inventory from the latest snapshot, determined by directory name."""
    return read_landed(spark, data_dir, INVENTORY, REPORT_DATE)


def scan_latest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw holdings from all days in the latest year/month partition."""
    return read_landed(spark, data_dir, HOLDINGS, REPORT_DATE, by_day=True)


def scan_process_month(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Read the raw segments from the month partition of ``process_date``."""
    return read_landed(spark, data_dir, SEGMENTS, process_date)

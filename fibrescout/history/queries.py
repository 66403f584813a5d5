"""Named change detection queries over a directory of source tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout import storage
from fibrescout.history.inventory import compare_snapshots, line_periods
from fibrescout.history.market import (
    holding_changes,
    line_churn,
    rival_presence_changes,
    segment_transitions,
)
from fibrescout.history.prospects import compare_runs
from fibrescout.operators.timeline import collect_periods
from fibrescout.plans.footprint import build_footprint
from fibrescout.plans.schema import FOOTPRINT_SCHEMA
from fibrescout.session import run_concurrently
from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    RIVALS,
    SEGMENTS,
    SUBSCRIPTIONS,
    MissingLoadError,
)
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import MONTHLY_REPORT_DATES

log = logging.getLogger(__name__)


def prospect_changes(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date = MONTHLY_REPORT_DATES[-2],
    process_date: date = MONTHLY_REPORT_DATES[-1],
) -> DataFrame:
    """Return prospects added, removed or changed between two runs, each built from the loads as of its date."""
    sources = open_sources(spark, data_dir)

    def build_prospects_as_of(day: date) -> DataFrame:
        try:
            return build_footprint(sources.inputs_known_on(day), day)
        except MissingLoadError as exc:
            log.warning("The run of %s has no prospects: %s", day, exc)
            return storage.create_empty_df(spark, FOOTPRINT_SCHEMA)

    return compare_runs(
        *run_concurrently(spark, build_prospects_as_of, [earlier_date, process_date])
    )


def inventory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites added, removed, connected, disconnected or changed between the two latest snapshots."""
    inventory = open_sources(spark, data_dir).table(INVENTORY)
    *_, before_date, after_date = None, None, *collect_periods(inventory, "load_date")
    return compare_snapshots(inventory, before_date, after_date)


def line_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's site history as validity periods."""
    return line_periods(open_sources(spark, data_dir).table(INVENTORY))


def rival_monthly_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that a competitor entered or left between monthly reports."""
    return rival_presence_changes(open_sources(spark, data_dir).table(RIVALS))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company transitions between size segments across consecutive loads."""
    return segment_transitions(open_sources(spark, data_dir).table(SEGMENTS))


def holdings_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month changes in each company's product holdings."""
    return holding_changes(open_sources(spark, data_dir).table(HOLDINGS))


def subscription_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opening, lost and gained lines between subscription loads, per holder segment."""
    return line_churn(open_sources(spark, data_dir).table(SUBSCRIPTIONS))

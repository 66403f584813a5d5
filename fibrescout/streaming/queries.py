"""Named queries that replay a directory of source tables through a streaming job and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout.sources.definitions import INVENTORY, RIVALS, SEGMENTS
from fibrescout.sources.tables import open_sources
from fibrescout.storage import new_work_path
from fibrescout.streaming.billing import BillingMatcher, ProductListAggregator
from fibrescout.streaming.inventory import InventoryIngest, LineTracker
from fibrescout.streaming.prospects import ProspectAnnouncer
from fibrescout.streaming.replay import replay_feeds
from fibrescout.vocabulary import REPORT_DATE


def stream_inventory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inventory into a typed table and return occupancy counts per snapshot and district."""
    return replay_feeds(
        InventoryIngest(spark, new_work_path(spark, "ingest")),
        open_sources(spark, data_dir),
    )


def stream_line_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each line, tolerating late and duplicate inventory rows."""
    return replay_feeds(
        LineTracker(spark, new_work_path(spark, "lines")), open_sources(spark, data_dir)
    )


def stream_subscription_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and speed lists per line and month."""
    return replay_feeds(
        ProductListAggregator(spark, new_work_path(spark, "product-lists")),
        open_sources(spark, data_dir),
    )


def stream_line_billing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation of a line on a port to that line's billing records within 14 days."""
    return replay_feeds(
        BillingMatcher(spark, new_work_path(spark, "billing-match")),
        open_sources(spark, data_dir),
    )


def stream_new_prospects(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Emit each prospect once, when it first appears in the registry."""
    tables = open_sources(spark, data_dir)
    static_dfs = tables.current(process_date, INVENTORY, SEGMENTS, RIVALS)
    return replay_feeds(
        ProspectAnnouncer(spark, new_work_path(spark, "announcements"), *static_dfs),
        tables,
    )

"""Tests for streaming jobs with crashes, late-arriving data and long-running feeds."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fibrescout.plans.inventory import parse_ports
from fibrescout.sources.definitions import INVENTORY, SUBSCRIPTIONS
from fibrescout.sources.tables import TableSources
from fibrescout.streaming.billing import BillingMatcher
from fibrescout.streaming.feeds import read_feed
from fibrescout.streaming.inventory import InventoryIngest, LineTracker, count_occupancy
from fibrescout.streaming.replay import replay_feeds
from tests.messy_tables import generate_messy_tables
from tests.support import create_arrow_table, collect_multiset, make_records


def append_feed_file(spark, root, source, rows: list[dict]):
    """Atomically add a Parquet file to a source's feed and return the feed as a streaming DataFrame."""
    feed_dir = root / source.name
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(source, rows), feed_dir / ".arriving")
    (feed_dir / ".arriving").rename(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    )
    return read_feed(spark, str(feed_dir), source)


def test_late_row_updates_line_first_seen_date_but_not_address(spark, tmp_path):
    job = LineTracker(spark, str(tmp_path / "job"))
    columns = "osp_areatel load_date id_direccion_xygo"
    april, june = date(2024, 4, 8), date(2024, 6, 10)
    job.catch_up(
        append_feed_file(
            spark,
            tmp_path,
            INVENTORY,
            make_records(columns, ("021", june, "9"), ("021", june, None)),
        )
    )
    assert collect_multiset(job.result()) == {("021", june, june, 1, 9, None, None): 1}
    job.catch_up(
        append_feed_file(
            spark, tmp_path, INVENTORY, make_records(columns, ("021", april, "1"))
        )
    )
    assert collect_multiset(job.result()) == {("021", april, june, 2, 9, None, None): 1}


def test_late_billing_records_match_within_join_window(spark, tmp_path):
    job = BillingMatcher(spark, str(tmp_path / "job"))
    snapshot_date = date(2023, 12, 25)
    ports = make_records(
        "osp_areatel load_date", ("021", snapshot_date), ("021", date(2025, 1, 1))
    )
    inventory_stream = append_feed_file(spark, tmp_path, INVENTORY, ports)
    job.catch_up(inventory_stream, append_feed_file(spark, tmp_path, SUBSCRIPTIONS, []))
    billing_dates = [
        date(2023, 12, 10),
        date(2023, 12, 11),
        date(2024, 1, 8),
        date(2024, 1, 9),
    ]
    billing_records = make_records(
        "service_id valid_ind load_date",
        *(("021", 1, load_date) for load_date in billing_dates),
    )
    job.catch_up(
        inventory_stream,
        append_feed_file(spark, tmp_path, SUBSCRIPTIONS, billing_records),
    )
    assert collect_multiset(job.result(), "snapshot_date lag_days") == {
        (snapshot_date, -14): 1,
        (snapshot_date, 14): 1,
    }


def test_replay_supports_uppercase_column_names(spark, tmp_path):
    table = create_arrow_table(
        INVENTORY, make_records("osp_areatel", ("021",), ("022",))
    )
    pq.write_table(
        table.rename_columns(list(map(str.upper, table.column_names))),
        tmp_path / "fibre_inventory.parquet",
    )
    lines_df = replay_feeds(
        LineTracker(spark, str(tmp_path / "job")),
        TableSources(spark, tmp_path),
        deliveries=1,
    )
    assert collect_multiset(lines_df, "line") == {("021",): 1, ("022",): 1}


def test_running_ingest_keeps_occupancy_counts_consistent_with_ports_table(
    spark, messy_dir, tmp_path
):
    job = InventoryIngest(spark, str(tmp_path / "job"))
    rows = generate_messy_tables(seed=1)[INVENTORY]
    active_queries = job.follow(
        append_feed_file(spark, tmp_path, INVENTORY, []), every="100 milliseconds"
    )
    try:
        for batch in (rows[:300], rows[300:]):
            append_feed_file(spark, tmp_path, INVENTORY, batch)
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()

    ports_df = spark.read.parquet(job.ports_folder)
    assert collect_multiset(ports_df) == collect_multiset(
        parse_ports(TableSources(spark, messy_dir).table(INVENTORY), "load_date")
    )
    assert collect_multiset(job.result()) == collect_multiset(count_occupancy(ports_df))
    assert (tmp_path / "job/ports/load_date=2024-06-10").is_dir()

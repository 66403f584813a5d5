"""Tests that landing keeps memory usage low regardless of how many rows a task writes."""

from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fibrescout.sources.definitions import INVENTORY, SALES_CALLS, SUBSCRIPTIONS
from fibrescout.sources.landing import land
from tests.support import collect_multiset, get_stage_metrics


def measure_execution_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the peak execution memory (sorting and aggregation) in bytes, summed over the action's stages."""
    return sum(
        stage.peakExecutionMemory() for stage in get_stage_metrics(spark, action)
    )


def create_interleaved_loads(spark: SparkSession, num_loads: int):
    """Create a single-partition DataFrame with monthly load dates assigned round-robin."""
    df = spark.range(100 * num_loads, numPartitions=1)
    return df.selectExpr(
        "id", f"add_months(DATE '2023-01-10', int(id % {num_loads})) AS load_date"
    )


def test_landing_snapshots_uses_no_execution_memory(spark, tmp_path):
    df = create_interleaved_loads(spark, 4)
    original_conf = spark.conf.getAll
    assert (
        measure_execution_memory(
            spark, lambda: land(df, INVENTORY, f"{tmp_path}/inventory")
        )
        == 0
    )
    assert collect_multiset(
        spark.read.orc(f"{tmp_path}/inventory/20230210")
    ) == collect_multiset(df.filter("id % 4 = 1"))
    assert spark.conf.getAll == original_conf


def test_landing_writes_all_rows_when_snapshots_exceed_open_file_limit(spark, tmp_path):
    df = create_interleaved_loads(spark, 20)
    land(df, INVENTORY, f"{tmp_path}/inventory")
    landed_df = spark.read.orc(f"{tmp_path}/inventory/*")
    assert collect_multiset(
        landed_df.filter(
            "contains(_metadata.file_path, date_format(load_date, '/yyyyMMdd/'))"
        )
    ) == collect_multiset(df)


def test_landing_monthly_partitions_uses_no_execution_memory(spark, tmp_path):
    df = create_interleaved_loads(spark, 7)
    assert (
        measure_execution_memory(
            spark, lambda: land(df, SUBSCRIPTIONS, f"{tmp_path}/lines")
        )
        == 0
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/lines/year=2023/month=03")
    ) == collect_multiset(df.filter("id % 7 = 2"))


def test_large_call_log_is_written_in_small_row_groups(spark, tmp_path):
    calls_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id AS call_id", "sha2(string(id), 512) AS outcome"
    )
    land(calls_df, SALES_CALLS, f"{tmp_path}/calls")
    (metadata,) = map(pq.read_metadata, tmp_path.glob("calls/*.parquet"))
    assert metadata.num_rows == 400_000
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 32 * 2**20
    )

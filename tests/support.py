"""Helpers for building small source tables and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fibrescout.sources.definitions import KNOWN_SOURCES, Source

JUNE_LOAD_DATE = date(2024, 6, 10)
NUM_HOMES = 20_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}
_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(source: Source, records: list[dict]) -> pa.Table:
    """Build an Arrow table for a source. ``load_date`` defaults to ``JUNE_LOAD_DATE`` and other columns to null."""
    columns = (column.split() for column in source.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    assert all(name in schema.names for record in records for name in record)
    return pa.Table.from_pylist(
        [{"load_date": JUNE_LOAD_DATE, **record} for record in records], schema
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_source_df(
    spark: SparkSession, source: Source, columns: str, *rows: tuple
) -> DataFrame:
    """Create a DataFrame with the source's schema from the given rows."""
    return spark.createDataFrame(
        create_arrow_table(source, make_records(columns, *rows))
    )


def write_tables(output_dir: Path, tables: dict[Source, list[dict]]) -> str:
    """Write all source tables as Parquet. Sources missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for source in KNOWN_SOURCES:
        pq.write_table(
            create_arrow_table(source, tables.get(source, [])),
            output_dir / f"{source.name}.parquet",
        )
    return str(output_dir)


def collect_multiset(df: DataFrame, columns: str = "*") -> Counter:
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns.split()).collect())


def largest_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    rows_per_task = Counter(
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the metrics of each executed stage."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    planned_stages = map(
        sc.statusTracker().getStageInfo,
        {stage for job in jobs for stage in job.stageIds},
    )
    # Skipped stages write nothing and are evicted from the status store first in a long-running session.
    executed_stage_ids = [
        stage.stageId for stage in planned_stages if stage and stage.numCompletedTasks
    ]
    return list(map(scala_sc.statusStore().lastStageAttempt, executed_stage_ids))


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run an action and return its total shuffle write records and bytes."""
    stages = get_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def get_broadcast_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the row count of each table it broadcasts."""
    start_time_ms = spark._jvm.java.lang.System.currentTimeMillis()
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for query in as_java(store.executionsList()):
        if query.submissionTime() < start_time_ms:
            continue
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(store.executionMetrics(query.executionId()).toList())
        }
        for node in as_java(store.planGraph(query.executionId()).allNodes()):
            if node.name() == "BroadcastExchange":
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                row_counts.append(
                    int(
                        metric_values.get(
                            accumulator_ids["number of output rows"], "0"
                        ).replace(",", "")
                    )
                )
    return row_counts


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Fixture helper: run each selected ``case`` of the module concurrently, as one small query leaves cores idle."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            item.callspec.params["case"]: pool.submit(
                run_case, item.callspec.params["case"]
            )
            for item in items
        }
        pool.shutdown(cancel_futures=True)


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_float_keys), [value for value in row if isinstance(value, float)]]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over ``tables_dir``; return the row count."""
    with duckdb.connect() as conn:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        relation = conn.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        assert result_df.dtypes == list(
            zip(relation.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types))
        )
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = sorted((tuple(row) for row in result_df.collect()), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return len(actual)

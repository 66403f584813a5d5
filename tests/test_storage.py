"""Tests for intermediate result storage and concurrent job submission."""

from types import SimpleNamespace

import pytest

from fibrescout import storage
from fibrescout.session import default_settings, run_concurrently


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Return a minimal SparkSession stub for resolving work paths."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=sc
    )


def test_work_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs://shared/checkpoints/")
    first_path = storage.new_work_path(cluster_session, "test")
    second_path = storage.new_work_path(cluster_session, "test")
    assert first_path.startswith("hdfs://shared/checkpoints/fibrescout/test-")
    assert first_path != second_path


def test_only_local_mode_falls_back_to_temp_dir():
    assert storage.new_work_path(make_stub_session("local[2]", None), "test")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_path(make_stub_session("yarn", None), "test")


def test_materialized_rows_are_computed_once(spark):
    nondeterministic_df = spark.range(3).selectExpr(
        "java_method('java.lang.System', 'nanoTime') AS now"
    )
    materialized_df = storage.materialize(nondeterministic_df, "test")
    assert sorted(materialized_df.collect()) == sorted(
        materialized_df.select("now").collect()
    )


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.caseSensitive") == "true"
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    try:
        results = run_concurrently(
            spark, lambda item: (item, sc.getLocalProperty("team")), range(3)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(0, "sales"), (1, "sales"), (2, "sales")]


def test_only_scratch_tables_are_dropped(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = storage.materialize(input_df, "test")
    storage.drop_scratch_tables(input_df, materialized_df, materialized_df)
    assert input_df.count() == 3
    assert not any(storage.exists(spark, path) for path in materialized_df.inputFiles())


def test_overwrite_moves_existing_files_to_hidden_dir(spark, tmp_path):
    partition_dir = tmp_path / "batch=1"
    storage.write_with_success_marker(spark.range(3), str(partition_dir))
    (partition_dir / "notes.txt").write_text("someone else's")
    storage.write_with_success_marker(spark.range(1), f"{partition_dir}/")
    assert spark.read.parquet(str(tmp_path)).collect() == [(0, 1)]
    assert [file.read_text() for file in tmp_path.glob("_retired/*/notes.txt")] == [
        "someone else's"
    ]

"""Spark session setup for the CLI, and concurrent job submission."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fibrescout import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static settings, which cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2000 shuffle partitions Spark averages block sizes, which would hide hot keys from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state has one entry per line, so store it on disk. Cluster settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Broadcast join thresholds: the first applies to file-based size estimates, the second to runtime shuffle statistics.
_AUTO_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(
    app_name: str = "fibrescout", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one tuned for this library. The tuning does not affect results."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _set_missing_settings(spark, _STATE_STORE_DEFAULTS)
    return spark


def create_session_with_catalog(spark: SparkSession, catalog_dir: str) -> SparkSession:
    """Create a session with the same SQL settings and a persistent catalog in a locally mounted directory.

    Catalog state is shared with other sessions only through that directory. Intended for deployments without a
    metastore service: the directory holds an embedded Derby database, which only one application can open at a time.
    """
    scheme, _, path = storage.qualify_path(spark, catalog_dir).partition(":")
    if scheme != "file":
        raise ValueError(
            f"An embedded catalog needs a mounted folder, which {catalog_dir} is not"
        )
    silence_derby(spark)
    settings = _get_sql_settings(spark) | {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.warehouse.dir": f"file:{path}/warehouse",
        "javax.jdo.option.ConnectionURL": f"jdbc:derby:{path}/metastore;create=true",
    }
    jvm = spark._jvm
    jvm_session = jvm.org.apache.spark.sql.classic.SparkSession(
        spark._jsc.sc(), jvm.java.util.HashMap(settings)
    )
    return SparkSession(spark.sparkContext, jvm_session)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to an isolated session, so that the extra SQL settings do not affect jobs in other threads."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**_get_sql_settings(spark), **settings}.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_adaptive_broadcasts(df: DataFrame) -> DataFrame:
    """Return ``df`` with automatic broadcasts limited to join sides that AQE measures within the session's threshold.

    Spark otherwise estimates from compressed file sizes, where a million companies take only a few megabytes. Their
    hash table needs many times that on every executor's heap and, unlike a shuffle join, cannot spill.
    """
    conf = df.sparkSession.conf
    threshold = conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or conf.get(
        _AUTO_BROADCAST_THRESHOLD_KEY
    )
    return with_settings(
        df,
        {_AUTO_BROADCAST_THRESHOLD_KEY: "-1", _AQE_BROADCAST_THRESHOLD_KEY: threshold},
    )


def _get_sql_settings(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }


def silence_derby(spark: SparkSession) -> None:
    """Discard Derby's log to keep it out of the working directory, unless a log file is configured."""
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    *,
    max_workers: int = 9,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that independent Spark jobs run concurrently.

    The threads inherit the caller's job group and tags: cancelling the caller's jobs cancels these too.
    """
    items = list(items)
    if len(items) == 1:
        return [func(items[0])]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]

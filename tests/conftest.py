"""Shared Spark session and test data fixtures."""

import pytest
from pyspark.sql import SparkSession

from fibrescout.session import build_session, default_settings
from fibrescout.sources.definitions import INVENTORY, SUBSCRIPTIONS
from tests.example_tables import EXAMPLE_TABLES
from tests.messy_tables import generate_messy_tables
from tests.support import NUM_HOMES, make_records, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many short queries, for which the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def residential_dir(tmp_path_factory) -> str:
    """Write the example tables plus many connected residential sites with no registered company."""
    home_ids = [str(100_000 + i) for i in range(NUM_HOMES)]
    extra_rows = {
        INVENTORY: make_records(
            "osp_areatel id_direccion_xygo id_dependencia_xygo",
            *((home_id, home_id, "1") for home_id in home_ids),
        ),
        SUBSCRIPTIONS: make_records(
            "service_id valid_ind", *((home_id, 1) for home_id in home_ids)
        ),
    }
    tables = {
        source: [*rows, *extra_rows.get(source, [])]
        for source, rows in EXAMPLE_TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("residential"), tables)


@pytest.fixture
def shuffling_spark(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the skew threshold to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, settings):
        yield spark

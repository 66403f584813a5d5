"""Tests for source landing and for selecting which loads a run reads."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fibrescout.sources.definitions import (
    INVENTORY,
    PROJECTS,
    MissingColumnError,
    MissingLoadError,
)
from fibrescout.sources.landing import land_tables
from fibrescout.sources.tables import TableSources
from tests.support import create_arrow_table, collect_multiset, create_source_df

PROCESS_DATE = date(2024, 6, 15)


def write_source_folders(root, source, column, *folders):
    """Write a single-row Parquet file to each folder, with ``column`` set to the folder name."""
    for folder in folders:
        (root / source.name / folder).mkdir(parents=True)
        pq.write_table(
            create_arrow_table(source, [{column: folder}]),
            root / source.name / folder / "rows.parquet",
        )


def test_missing_column_error_names_the_column(spark):
    with pytest.raises(
        MissingColumnError,
        match="rollout_projects lacks the required columns estado_hp",
    ):
        PROJECTS.conform(create_source_df(spark, PROJECTS, "").drop("estado_hp"))


@pytest.fixture(scope="module")
def stores(spark, messy_dir, tmp_path_factory):
    table_sources = TableSources(spark, messy_dir)
    return table_sources, land_tables(
        table_sources, str(tmp_path_factory.mktemp("landed"))
    )


def test_table_and_landed_sources_return_same_inputs(stores):
    for table_df, landed_df in zip(*(store.inputs(PROCESS_DATE) for store in stores)):
        assert collect_multiset(table_df) == collect_multiset(landed_df)


def test_point_in_time_read_excludes_later_loads(stores):
    for store in stores:
        inputs = store.inputs_known_on(date(2024, 5, 3))
        assert set(collect_multiset(inputs.inventory, "load_date")) == {
            (date(2024, 4, 8),)
        }
        assert set(collect_multiset(inputs.subscriptions, "load_date")) == {
            (date(2024, 5, 2),)
        }
        assert set(collect_multiset(inputs.holdings, "load_date")) == {
            (date(2024, 4, 5),),
            (date(2024, 4, 13),),
        }
        with pytest.raises(MissingLoadError, match="rival_coverage, company_segments"):
            store.inputs_known_on(date(2024, 2, 1))


def test_landing_does_not_overwrite_existing_source(stores):
    table_sources, landed_sources = stores
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        land_tables(table_sources, landed_sources.root, PROJECTS)


SMALL_HEAP_LANDING_SCRIPT = """
import sys
from fibrescout.session import build_session
from fibrescout.sources.definitions import INVENTORY
from fibrescout.sources.landing import land

spark = build_session(settings={"spark.master": "local[1]", "spark.driver.memory": "512m"})
texts = [f"string(id DIV 2) AS text_{number}" for number in range(12)]
land(spark.range(300_000).selectExpr(*texts, "DATE '2024-06-10' AS load_date"), INVENTORY, sys.argv[1])
"""


def test_lands_high_cardinality_strings_with_small_heap(spark, tmp_path):
    command = [
        sys.executable,
        "-c",
        SMALL_HEAP_LANDING_SCRIPT,
        str(tmp_path / "inventory"),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    landed_df = spark.read.orc(str(tmp_path / "inventory/20240610"))
    assert landed_df.selectExpr("count(*)", "count(DISTINCT text_11)").first() == (
        300_000,
        150_000,
    )

"""Tests for the daily run, backfill and prospect register, including failures and reruns."""

import uuid
from dataclasses import replace
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from fibrescout.jobs.register import ProspectRegister
from fibrescout.sources.landing import land_tables
from fibrescout.sources.tables import TableSources
from tests.support import collect_multiset

YESTERDAY = date(2024, 6, 14)
TODAY = date(2024, 6, 15)


class SimulatedFailure(Exception):
    """Raised to simulate a failure that aborts a run."""


def stop(*_):
    raise SimulatedFailure


@pytest.fixture(scope="module")
def sources(spark, example_dir, tmp_path_factory):
    return land_tables(
        TableSources(spark, example_dir), str(tmp_path_factory.mktemp("sources"))
    )


def create_failing_df(spark):
    """Create a DataFrame whose last task fails, so a write aborts after other tasks have written their files."""
    return spark.range(100, 900, numPartitions=16).filter(
        "id < 850 OR raise_error('lost executor') IS NULL"
    )


def create_prospects_df(spark, process_date: date, *rows: tuple):
    """A prospect table from (rut, segmento, mes_gratis), all at one site."""
    values = ", ".join(map(str, rows))
    return spark.sql(f"FROM VALUES {values} t(rut, segmento, mes_gratis)").withColumns(
        {
            "id_direccion_xygo": F.lit(1),
            "id_dependencia_xygo": F.lit(1),
            "fecha_proceso": F.lit(process_date),
        }
    )


@pytest.mark.parametrize(
    "order", sorted(set(permutations([YESTERDAY, TODAY, TODAY]))), ids=str
)
def test_register_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    rows_by_date = {
        YESTERDAY: [("gone", "MICRO", 1), ("stays", "MEDIANA", 1)],
        TODAY: [
            ("stays", "PEQUEÑA", 0),
            ("stays", "MICRO", 0),
            ("new", "MICRO", 0),
            ("new", "MICRO", 1),
        ],
    }
    for process_date in order:
        ProspectRegister(spark, str(tmp_path)).merge(
            create_prospects_df(spark, process_date, *rows_by_date[process_date])
        )
    register_df = ProspectRegister(spark, str(tmp_path)).read(TODAY)
    assert set(
        collect_multiset(
            register_df, "rut first_seen last_seen runs segmento mes_gratis active"
        )
    ) == {
        ("gone", YESTERDAY, YESTERDAY, 1, "MICRO", 1, False),
        ("stays", YESTERDAY, TODAY, 2, "MICRO", 0, True),
        ("new", TODAY, TODAY, 1, "MICRO", 1, True),
    }


def test_failed_merge_preserves_previous_register(spark, tmp_path):
    register = ProspectRegister(spark, str(tmp_path))
    updates_df = create_prospects_df(spark, TODAY, ("new", "MICRO", 0))
    register.merge(create_prospects_df(spark, YESTERDAY, ("old", "MICRO", 0)))
    with pytest.raises(Exception, match="lost executor"):
        register.merge(
            updates_df.repartition(1).withColumn(
                "mes_gratis", F.raise_error("lost executor").cast("int")
            )
        )
    assert collect_multiset(register.read(YESTERDAY), "rut") == {("old",): 1}
    register.merge(updates_df)
    assert collect_multiset(register.read(TODAY), "rut") == {("old",): 1, ("new",): 1}

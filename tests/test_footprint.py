"""Tests for the prospect table, using a hand-written dataset in which each row covers a specific case."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from fibrescout.operators.grouping import union_by_name
from fibrescout.plans.footprint import FootprintOptions, build_footprint
from fibrescout.plans.schema import FOOTPRINT_SCHEMA, SchemaMismatchError, check_schema
from fibrescout.session import default_settings
from fibrescout.sources.base import Inputs
from fibrescout.sources.tables import TableSources
from tests.support import collect_multiset, data_dir, largest_task_share

PROCESS_DATE = date(2024, 6, 15)


@pytest.fixture(scope="module")
def inputs(spark, example_dir) -> Inputs:
    return TableSources(spark, example_dir).inputs(PROCESS_DATE)


def test_example_dataset_produces_expected_rows(inputs):
    rows = build_footprint(inputs, PROCESS_DATE).orderBy("calle", "rut").collect()

    def select_values(columns: str) -> list[tuple]:
        return [tuple(row[name] for name in columns.split()) for row in rows]

    assert select_values("calle rut rutdv segmento razon_social voz ejecutivo") == [
        ("A", "076123456K", "76123456-K", "MEDIANA", "ALFA SPA", None, "E1"),
        ("C", "0012345674", "1234567-4", "PEQUEÑA", None, 3, None),
        ("F", "0012345674", "1234567-4", "PEQUEÑA", None, 3, None),
        ("F", "076123456K", "76123456-K", "MEDIANA", "ALFA SPA", None, "E1"),
        ("I", "0012345674", "1234567-4", "PEQUEÑA", None, 3, None),
        ("J", "0012345674", "1234567-4", "PEQUEÑA", None, 3, None),
    ]
    port_columns = "semanas_liberacion productos_contratados velocidad_contratada competencia claro entel mes_gratis"
    assert select_values(port_columns) == [
        (2, "[BAF, TV]", "[600]", 1, 0, 1, 1),
        (0, None, None, None, 1, 0, 0),
        (None, None, None, None, None, None, 0),
        (None, None, None, None, None, None, 0),
        (-1, None, None, None, None, None, 0),
        (2, "[]", "[]", None, None, None, 0),
    ]
    assert set(select_values("estado_fibra direccion_comercial fecha_proceso")) == {
        ("Ocupada", 1, PROCESS_DATE)
    }


def test_exact_site_key_option_restores_dropped_site(inputs):
    footprint_df = build_footprint(
        inputs, PROCESS_DATE, FootprintOptions(exact_site_key=True)
    )
    assert collect_multiset(footprint_df, "calle estado_fibra") == Counter(
        (street, "Ocupada") for street in "ACDFFIJ"
    )


def test_blank_line_is_vacant_option_changes_only_status_labels(inputs):
    footprint_df = build_footprint(
        inputs, PROCESS_DATE, FootprintOptions(blank_line_is_vacant=True)
    )
    assert collect_multiset(footprint_df, "calle estado_fibra") == {
        ("A", "Ocupada"): 1,
        ("C", "Disponible"): 1,
        ("F", "No Disponible"): 2,
        ("I", None): 1,
        ("J", "Ocupada"): 1,
    }


def test_target_segments_and_competitors_are_configurable(inputs):
    options = FootprintOptions(
        target_segments=("PEQUEÑA", "Micro"), free_month_rivals=("claro",)
    )
    footprint_df = build_footprint(inputs, PROCESS_DATE, options)
    assert set(collect_multiset(footprint_df, "calle mes_gratis")) == {
        ("C", 1),
        ("F", 0),
        ("H", 0),
        ("I", 0),
        ("J", 0),
    }


def test_output_is_independent_of_input_order_and_duplicates(spark, messy_dir):
    original_inputs = TableSources(spark, messy_dir).inputs(PROCESS_DATE)
    duplicated_inputs = Inputs(*(df.union(df).repartition(3) for df in original_inputs))
    expected = collect_multiset(build_footprint(original_inputs, PROCESS_DATE))
    assert set(expected.values()) == {1}
    assert (
        collect_multiset(build_footprint(duplicated_inputs, PROCESS_DATE)) == expected
    )


def count_executed_scans(plan: str) -> int:
    """Count the file scans in an adaptive plan and its subqueries, excluding the "Initial Plan" sections."""
    scan_count, initial_plan_depth = 0, None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        scan_count += "FileScan" in line
    return scan_count


def test_each_source_is_scanned_once_with_filter_pushdown_and_column_pruning(spark):
    footprint_df = build_footprint(
        TableSources(spark, data_dir("sf0.001")).inputs(PROCESS_DATE), PROCESS_DATE
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        footprint_df._jdf.queryExecution(), "formatted"
    )
    assert "EqualTo(load_date,2024-06-10)" in plan
    assert "osp_eq_id" not in plan and "nombre_calle" not in plan

    footprint_df.collect()
    assert (
        count_executed_scans(
            footprint_df._jdf.queryExecution().executedPlan().toString()
        )
        == 9
    )


def test_each_source_is_scanned_once_without_broadcasts_or_aqe(shuffling_spark, inputs):
    with default_settings(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            build_footprint(inputs, PROCESS_DATE)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("FileScan") == 9


def test_skewed_company_and_address_keys_are_split_across_tasks(
    shuffling_spark, inputs
):
    units_df = shuffling_spark.range(1000, 21_000, numPartitions=16).selectExpr(
        "'10' AS address", "string(id) AS unit"
    )
    ports_df = units_df.selectExpr(
        "address AS id_direccion_xygo",
        "unit AS id_dependencia_xygo",
        "'' AS osp_areatel",
        "'1' AS osp_idavba",
    )
    tenancies_df = units_df.selectExpr(
        "address AS id_direccion",
        "unit AS id_dependencia",
        "'76123456K' AS rut_cliente",
    )
    skewed_inputs = inputs._replace(
        inventory=union_by_name([inputs.inventory, ports_df]),
        registry=union_by_name([inputs.registry, tenancies_df]),
    )

    footprint_df = build_footprint(skewed_inputs, PROCESS_DATE)
    assert len(footprint_df.collect()) == 20_006
    plan = footprint_df._jdf.queryExecution().executedPlan().toString()
    for join_key in ("idavba", "id_direccion_xygo", "rut"):
        assert f"(skew=true) [{join_key}#" in plan
    assert largest_task_share(footprint_df) < 0.3


def test_schema_check_reports_type_and_column_order_mismatches(inputs):
    footprint_df = build_footprint(inputs, PROCESS_DATE)
    assert len(FOOTPRINT_SCHEMA) == 48
    check_schema(footprint_df, FOOTPRINT_SCHEMA)
    with pytest.raises(SchemaMismatchError, match="vacancia"):
        check_schema(
            footprint_df.withColumn("vacancia", F.col("vacancia").cast("bigint")),
            FOOTPRINT_SCHEMA,
        )
    with pytest.raises(SchemaMismatchError, match="order"):
        check_schema(
            footprint_df.select(sorted(footprint_df.columns)), FOOTPRINT_SCHEMA
        )

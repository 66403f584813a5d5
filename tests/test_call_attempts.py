"""Tests for yield by call attempt, using a synthetic call log and hand-computed expected results."""

from datetime import date

from fibrescout.sales.outcomes import compute_yield_by_attempt
from fibrescout.sources.definitions import SALES_CALLS
from tests.support import collect_multiset, create_source_df


def test_same_day_calls_count_as_one_attempt_and_long_gap_resets_count(spark):
    calls_df = create_source_df(
        spark,
        SALES_CALLS,
        "rut_cliente call_date outcome",
        ("1", date(2024, 1, 1), "NO CONTESTA"),
        ("1", date(2024, 1, 31), "NO CONTESTA"),
        ("01", date(2024, 1, 31), " interesado"),
        ("1", date(2024, 3, 2), "RECHAZA"),
        ("2", date(2024, 1, 1), None),
        ("2", None, "INTERESADO"),
        (None, date(2024, 1, 1), "INTERESADO"),
    )
    attributed_lines_df = spark.range(2).selectExpr(
        "'0000000001' AS rut", "DATE '2024-01-31' AS call_date"
    )
    companies_df = spark.sql("SELECT '0000000001' AS rut, 'MICRO' AS segmento")
    assert collect_multiset(
        compute_yield_by_attempt(calls_df, attributed_lines_df, companies_df)
    ) == {
        ("MICRO", 1, 2, 1, 0, None, 0.5, 0.0): 1,
        ("MICRO", 2, 1, 1, 1, 30.0, 1.0, 1.0): 1,
        (None, 1, 1, 0, 0, None, 0.0, 0.0): 1,
    }

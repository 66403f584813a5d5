"""Tests for column expressions against worked examples and Python reference implementations."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fibrescout.functions import tax_ids
from fibrescout.functions.parsing import read_coordinate, read_date, read_integer
from fibrescout.functions.rules import (
    commercial_flag,
    free_month_flag,
    line_state,
    weeks_since,
)
from fibrescout.functions.site_keys import pack_site, unpack_site
from fibrescout.functions.text import format_sorted_array, fold_spelling


def evaluate(spark, column_fn, inputs, data_type=pa.string()) -> dict:
    """Apply ``column_fn`` to the inputs and return a mapping from each input to its result."""
    df = spark.createDataFrame(pa.table({"value": pa.array(list(inputs), data_type)}))
    return dict(df.select("value", column_fn(F.col("value"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_integer_parsing(either_mode):
    valid_cases = {
        "007": 7,
        "12.7": 12,
        "12.": 12,
        "+5": 5,
        "-0.9": 0,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        " 12",
        "12 ",
        "12\n",
        ".5",
        "1e2",
        "1,5",
        "--1",
        "١٢",
        "2147483648",
        "9" * 30,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(either_mode, read_integer, expected) == expected


def test_coordinate_parsing(either_mode):
    valid_cases = {
        "-33.5": Decimal("-33.5"),
        "+.5": Decimal("0.5"),
        "7.": Decimal(7),
        "-335E-1": Decimal("-33.5"),
        "-0.000000000000000000005": Decimal("-1e-20"),
        "5e-21": Decimal("1e-20"),
        "0e50": Decimal(0),
        "1e-999999999": Decimal(0),
        "9999.999999999999999999994": Decimal("9999.99999999999999999999"),
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "-33,5",
        " 1",
        "1\n",
        "1d",
        "NaN",
        "10000",
        "9999." + "9" * 21,
        "1e999999999",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(either_mode, read_coordinate, expected) == expected


def test_date_parsing(either_mode):
    valid_cases = {
        "2024": date(2024, 1, 1),
        " 2024-2 ": date(2024, 2, 1),
        "2024-2-29": date(2024, 2, 29),
        "2024-06-07 at\nnoon": date(2024, 6, 7),
        "2024-06-07T10:00": date(2024, 6, 7),
    }
    invalid_inputs = [
        None,
        "",
        "0000",
        "2023-02-29",
        "2024-13",
        "07/06/2024",
        "2024-06 x",
        "\t2024",
        "12024",
        "2024\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(either_mode, read_date, expected) == expected


NUMBER_LIKE = st.from_regex(
    r"[+-]?[0-9]{0,11}[.,]?[0-9]{0,23}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.sets(NUMBER_LIKE, min_size=30, max_size=60))
def test_numeric_parsing_matches_python_reference(spark, texts):
    def parse_integer(text):
        if (
            re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text)
            and -(2**31) <= int(Decimal(text)) < 2**31
        ):
            return int(Decimal(text))

    def parse_coordinate(text):
        if re.fullmatch(r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?", text):
            value = Decimal(text).quantize(
                Decimal("1e-20"), ROUND_HALF_UP, Context(prec=200)
            )
            return value if abs(value) < 10000 else None

    assert evaluate(spark, read_integer, texts) == {
        text: parse_integer(text) for text in texts
    }
    assert evaluate(spark, read_coordinate, texts) == {
        text: parse_coordinate(text) for text in texts
    }


def test_tax_id_join_key_keeps_last_ten_characters_and_is_idempotent(spark):
    # The tax IDs in this file are synthetic test data.
    expected = {
        "76123456K": "076123456K",
        "1234567890123": "4567890123",
        " 1k": "0000000 1k",
        "": "0" * 10,
        None: None,
    }
    assert evaluate(spark, tax_ids.join_form, expected) == expected
    assert (
        evaluate(spark, lambda rut: tax_ids.join_form(tax_ids.join_form(rut)), expected)
        == expected
    )


def test_tax_id_display_format(spark):
    expected = {
        "076123456K": "76123456-K",
        "0012345674": "1234567-4",
        "0" * 10: "0-0",
        "76123456-K": None,
    }
    assert evaluate(spark, tax_ids.display_form, expected) == expected


def test_tax_id_check_digit_validation(spark):
    expected = {
        "11.111.111-1": True,
        "10000013-k": True,
        "14-0": True,
        "11111111-2": False,
        "K": None,
        "0": None,
    }
    assert (
        evaluate(
            spark,
            lambda rut: tax_ids.has_valid_check_digit(tax_ids.normalize_rut(rut)),
            expected,
        )
        == expected
    )


def test_weeks_since_rounds_up(spark):
    today = date(2024, 6, 15)
    days_to_weeks = {8: 2, 7: 1, 1: 1, 0: 0, -6: 0, -7: -1}
    expected = {
        today - timedelta(days): weeks for days, weeks in days_to_weeks.items()
    } | {None: None}
    assert (
        evaluate(
            spark, lambda day: weeks_since(day, F.lit(today)), expected, pa.date32()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("line", "corrected", "occupied"),
    [
        (None, False, False),
        ("", False, True),
        ("", True, False),
        (" ", True, True),
        (None, True, False),
    ],
)
def test_line_state(spark, line, corrected, occupied):
    state_by_capacity = {
        3: "Disponible",
        0: "Sin Vacancia",
        None: "No Disponible",
        -1: None,
    }
    states = evaluate(
        spark,
        lambda capacity: line_state(
            F.lit(line), capacity, blank_line_is_vacant=corrected
        ),
        state_by_capacity,
        pa.int32(),
    )
    assert states == (
        dict.fromkeys(state_by_capacity, "Ocupada") if occupied else state_by_capacity
    )


def test_free_month_requires_targeted_competitor(spark):
    flags_df = spark.sql(
        "FROM VALUES (1, 0, 0, 0), (0, NULL, -1, 0), (1, NULL, NULL, NULL) t(claro, entel, mundo, wom)"
    )
    assert flags_df.select(
        free_month_flag(), free_month_flag(["claro"]), free_month_flag([])
    ).collect() == [
        (0, 1, 0),
        (1, 0, 0),
        (0, 1, 0),
    ]


def test_unregistered_site_is_commercial_only_for_business_segments(spark):
    expected = {"Pequeña": 1, "Gran Empresa": 1, "PEQUEÑA": 0, "Hogar": 0, None: 0}
    assert (
        evaluate(
            spark, lambda segment: commercial_flag(F.lit(False), segment), expected
        )
        == expected
    )


def test_address_normalization(spark):
    expected = {
        "  Ñuñoa   sur ": "NUNOA SUR",
        "güé\tç": "GUE\tç",
        "   ": None,
        None: None,
    }
    assert evaluate(spark, fold_spelling, expected) == expected


def test_formatted_arrays_are_sorted_lexicographically(spark):
    arrays_df = spark.sql(
        "FROM VALUES (array('300', '1000')), (array()), (array('b', '')) t(members)"
    )
    assert arrays_df.select(format_sorted_array(F.col("members"))).collect() == [
        ("[1000, 300]",),
        ("[]",),
        ("[, b]",),
    ]


def test_packed_site_keys_round_trip_and_preserve_sort_order(spark):
    ids = [-(2**31), -1, 0, 1, 2**31 - 1]
    sites = [(address, unit) for address in ids for unit in ids]
    packed_df = spark.createDataFrame(sites[::-1], "a int, u int").select(
        pack_site(F.col("a"), F.col("u")).alias("site")
    )
    assert (
        packed_df.orderBy("site").select(*unpack_site(F.col("site"))).collect() == sites
    )

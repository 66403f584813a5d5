"""Tests for joins, grouping, sampling and fuzzy matching against plain joins and brute force."""

import random
import string
from collections import Counter
from datetime import date
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators import joins
from fibrescout.operators.grouping import rollup_members, top_per_group
from fibrescout.operators.joins import lookup_join, skew_join
from fibrescout.operators.sampling import mark_stratified_sample
from fibrescout.operators.similarity import find_candidate_pairs, edit_distance_join
from fibrescout.operators.timeline import (
    detect_column_changes,
    get_latest_month_as_of,
    compute_transitions,
    build_validity_periods,
    with_next_value,
)
from fibrescout.session import default_settings
from tests.support import collect_multiset, largest_task_share


def create_skewed_df(spark, num_rows: int = 60_000) -> DataFrame:
    """Create a DataFrame with ``id`` and ``key`` columns in which half of the rows have key 0."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "xxhash64(id) AS id", "nullif(id % 2 * id, 1) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [None, "key = 1 OR key = 3 OR key IS NULL"])
def test_skew_join_matches_plain_join(spark, how, hot):
    left_df = spark.sql(
        "FROM VALUES (1, 'a'), (1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e') t(key, name)"
    )
    right_df = spark.sql(
        "FROM VALUES (1, 'x'), (1, 'y'), (2, NULL), (4, 'z'), (NULL, 'n') t(key, found)"
    )
    joined_df = skew_join(left_df, right_df, ["key"], how, hot=hot, spread_by=["name"])
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key", how)
    )


def test_skew_join_splits_unknown_hot_key_unlike_plain_join(shuffling_spark):
    df = create_skewed_df(shuffling_spark)
    lookup_df = create_skewed_df(shuffling_spark).groupBy("key").count()
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(skew_join(df, lookup_df, ["key"], "left")) < 0.15


def test_skew_join_salts_known_hot_key_without_aqe(shuffling_spark):
    df = create_skewed_df(shuffling_spark)
    lookup_df = create_skewed_df(shuffling_spark).groupBy("key").count()
    with default_settings(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(
            df, lookup_df, ["key"], "left", hot="key = 0", spread_by=["id"]
        )
        assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("rows_per_part", [1, 100])
def test_lookup_join_splits_hot_key_in_large_lookup(
    shuffling_spark, monkeypatch, rows_per_part
):
    monkeypatch.setattr(joins, "ROWS_PER_PART", rows_per_part)
    df = shuffling_spark.sql(
        "FROM VALUES (0L, 'hot'), (3L, 'plain'), (4L, 'absent'), (NULL, 'null') t(key, name)"
    )
    lookup_df = create_skewed_df(shuffling_spark, 10_000)
    joined_df = lookup_join(df, lookup_df, "key")
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(lookup_df, "key", "left")
    )
    assert largest_task_share(joined_df) < 0.3


def test_lookup_join_distributes_null_keys_without_aqe(shuffling_spark):
    df = create_skewed_df(shuffling_spark).replace(0, None, "key")
    with default_settings(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key", spread_by=["id"])
        assert largest_task_share(joined_df) < 0.2


def test_salted_lookup_is_not_broadcast_based_on_unsalted_size_estimate(spark):
    df = spark.range(10**9).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.range(100_000).selectExpr("id % 2 AS key")

    def get_physical_plan(joined_df: DataFrame) -> str:
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin [key" in get_physical_plan(
        df.join(lookup_df, "key", "left")
    )
    salted_df = skew_join(
        df, lookup_df, ["key"], "left", hot="key = 0", spread_by=["id"]
    )
    assert "BroadcastHashJoin [key" not in get_physical_plan(salted_df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        create_skewed_df(spark, 20), ["key"], [F.desc("id")], 2, "place"
    )
    assert collect_multiset(top_df.filter("key = 0"), "place") == {(1,): 1, (2,): 1}
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rollup_counts_shared_member_once_at_parent_level(spark):
    df = spark.sql(
        "FROM VALUES ('a', 1, true), ('b', 1, false), ('b', 1, NULL), (NULL, 2, false) t(team, who, ok)"
    )
    totals_df = rollup_members(
        df, ["team"], ["who"], {"members": F.lit(True), "good": F.col("ok")}
    )
    assert set(collect_multiset(totals_df)) == {
        (0, None, 2, 1),
        (1, "a", 1, 1),
        (1, "b", 1, 0),
        (1, None, 1, 0),
    }


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    df = spark.range(30_031).selectExpr(
        "id", "if(id < 1, 'one', if(id < 31, 'few', 'many')) AS kind"
    )

    def collect_sample(source_df: DataFrame, seed: int) -> set:
        marked_df = mark_stratified_sample(
            source_df, "kind", "id", Fraction(1, 10), seed, "drawn"
        )
        assert marked_df.count() == 30_031
        return set(collect_multiset(marked_df.filter("drawn"), "kind id"))

    sample = collect_sample(df, seed=1)
    assert Counter(stratum for stratum, _ in sample) == {
        "one": 1,
        "few": 3,
        "many": 3000,
    }
    assert 0.45 < sum(row_id < 15_000 for _, row_id in sample) / len(sample) < 0.55
    assert collect_sample(df.repartition(3), seed=1) == sample
    assert len(collect_sample(df, seed=2) & sample) < 500


@cache
def edits(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    substitution_cost = edits(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost, edits(first[1:], second) + 1, edits(first, second[1:]) + 1
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng, alphabet = random.Random(3), "ABÇ😀"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 5, 9, 10, 11, 12, 25)
    ]
    left_rows, right_rows = (
        {(rng.randrange(2), apply_random_edits(word)) for word in words * 12}
        for _ in range(2)
    )
    joined_df = edit_distance_join(
        spark.createDataFrame(
            [*left_rows, (0, None), (None, "A")], "block int, a string"
        ),
        spark.createDataFrame(
            [*right_rows, (0, None), (None, "A")], "block int, b string"
        ),
        ["block"],
        "a",
        "b",
        max_edits,
    )
    pairs = (
        (block, a, b, edits(a, b))
        for block, a in left_rows
        for right_block, b in right_rows
        if block == right_block
    )
    assert collect_multiset(joined_df) == Counter(
        pair for pair in pairs if pair[-1] <= max_edits
    )


@pytest.mark.parametrize("form", ["{} DEL VALLE", "AVENIDA PRESIDENTE {}"])
def test_common_street_prefix_or_suffix_does_not_inflate_candidate_pairs(spark, form):
    rng = random.Random(4)
    streets = [
        (0, form.format("".join(rng.choices(string.ascii_uppercase, k=9))))
        for _ in range(6000)
    ]
    left_df = spark.createDataFrame(streets[:3001], "block int, a string")
    right_df = spark.createDataFrame(streets[3000:], "block int, b string")
    pairs = collect_multiset(
        find_candidate_pairs(left_df, right_df, ["block"], "a", "b", 2)
    )
    assert (0, streets[3000][1], streets[3000][1]) in pairs
    assert pairs.total() < 5 * len(streets)


MONTHS = [date(2024, month, 1) for month in (1, 3, 4, 5, 9)]


@pytest.fixture
def moves(spark) -> DataFrame:
    """Return the history of a key that is unchanged for two periods, is missing for one, reappears and then changes."""
    rows = [
        ("k", month, place)
        for month, place in zip(MONTHS, ["here", "here", None, "here", "there"])
        if place
    ]
    return spark.createDataFrame(rows, "key string, period date, place string")


def test_gap_or_value_change_closes_validity_period(moves):
    assert set(
        collect_multiset(
            build_validity_periods(moves, MONTHS, "key", "place"),
            "place valid_from valid_to periods",
        )
    ) == {
        ("here", MONTHS[0], MONTHS[2], 2),
        ("here", MONTHS[3], MONTHS[4], 1),
        ("there", MONTHS[4], None, 1),
    }


def test_next_value_is_null_when_key_is_missing_from_next_period(moves):
    result_df = with_next_value(moves, MONTHS, ["key"], "place")
    assert [row.next_value for row in result_df.orderBy("period").collect()] == [
        "here",
        None,
        "there",
        None,
    ]


def test_each_period_selects_latest_month_as_of_cutoff(spark):
    days = [date(2024, 1, 5), date(2024, 3, 1), date(2024, 3, 9), date(2024, 3, 20)]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    cutoffs = dict(zip(MONTHS, [date(2024, 1, 1), date(2024, 2, 28), date(2024, 3, 9)]))
    assert set(collect_multiset(get_latest_month_as_of(df, "day", cutoffs))) == {
        (days[0], MONTHS[1]),
        (days[1], MONTHS[2]),
        (days[2], MONTHS[2]),
    }


def test_transitions_distinguish_missing_key_from_null_value(spark):
    first, second, third = MONTHS[:3]
    rows = [
        ("k", first, "b"),
        ("k", first, "a"),
        ("k", second, None),
        ("late", third, "c"),
    ]
    df = spark.createDataFrame(rows, "key string, period date, value string")
    assert set(
        collect_multiset(compute_transitions(df, MONTHS[:3], "key", "value"))
    ) == {
        ("k", second, True, True, "a", None),
        ("k", third, True, False, None, None),
        ("late", third, False, True, None, "c"),
    }


def test_column_changes_are_detected_across_missing_periods(spark):
    rows = [
        ("k", MONTHS[0], 1, 5),
        ("k", MONTHS[2], 2, 5),
        ("k", MONTHS[3], 2, 5),
        ("once", MONTHS[1], 9, 9),
    ]
    states_df = spark.createDataFrame(rows, "key string, period date, a int, b int")
    assert collect_multiset(detect_column_changes(states_df, "key", ["a", "b"])) == {
        ("k", MONTHS[2], MONTHS[0], "a", 1, 2): 1
    }

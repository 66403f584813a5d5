"""Test that Hamming nearest-neighbour search exactly matches brute-force search."""

import random
from collections import Counter
from itertools import zip_longest

import pytest

from fibrescout.llm.hamming_search import nearest_codes, with_sign_codes
from tests.support import collect_multiset


def brute_force_search(queries: list[tuple], items: list[tuple], k: int) -> Counter:
    def clean_rows(rows):
        return {
            (row_id, tuple(word or 0 for word in code))
            for row_id, code in rows
            if row_id is not None and code
        }

    def hamming_distance(left, right) -> int:
        return sum(
            ((a ^ b) % 2**64).bit_count()
            for a, b in zip_longest(left, right, fillvalue=0)
        )

    expected = Counter()
    candidates = clean_rows(items)
    for query_id, query in clean_rows(queries):
        nearest = sorted(
            (hamming_distance(query, code), item_id) for item_id, code in candidates
        )[:k]
        expected.update(
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        )
    return expected


def run_hamming_search(spark, queries, items, k) -> Counter:
    dfs = (
        spark.createDataFrame(rows, "vec_id long, code array<long>")
        for rows in (queries, items)
    )
    return collect_multiset(
        nearest_codes(*dfs, k), "query_id rank neighbour_id distance"
    )


@pytest.mark.parametrize("n_words", [1, 2])
def test_matches_brute_force_on_uniform_and_clustered_codes(spark, n_words):
    rng = random.Random(n_words)
    codes = [
        [rng.randrange(-(2**63), 2**63) for _ in range(n_words)] for _ in range(1200)
    ]
    codes += [codes[0]] * 700 + [
        [word ^ 1 << rng.randrange(63) for word in codes[1]] for _ in range(200)
    ]
    items = list(zip(rng.sample(range(len(codes)), len(codes)), codes))
    queries = [item for item in items if item[0] % 20 == 0]
    assert run_hamming_search(spark, queries, items, 10) == brute_force_search(
        queries, items, 10
    )


def test_handles_edge_case_rows_and_fewer_than_k_items(spark):
    items = [
        (1, [0]),
        (1, [0]),
        (2, [-1, -1]),
        (3, [None, 5]),
        (3, [7]),
        (None, [0]),
        (4, None),
        (5, []),
    ]
    queries = [*items, (9, [0, 0])]
    assert run_hamming_search(spark, queries, items, 10) == brute_force_search(
        queries, items, 10
    )
    assert not run_hamming_search(spark, queries, [], 10)


def test_sign_codes(spark):
    vectors = [[0.5, -0.5, 0.0, None, float("nan"), 2.0], [1.0] * 65, [], None]
    df = with_sign_codes(
        spark.createDataFrame(list(enumerate(vectors)), "n int, embedding array<float>")
    )
    assert [row.code for row in df.orderBy("n").collect()] == [
        [0b100001],
        [-1, 1],
        [],
        [],
    ]

"""Substring deduplication matches a sequential sliding-window reference implementation."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fibrescout.llm import arrays
from fibrescout.llm.substring_dedup import WindowPartitioner, remove_repeated_passages
from tests.llm.corpus import create_documents_df, generate_text, split_words
from tests.support import collect_multiset


def reference_substring_dedup(rows: list[tuple], window_size: int) -> Counter:
    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(passage)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


def run_substring_dedup(spark, rows, **options) -> Counter:
    return collect_multiset(
        remove_repeated_passages(create_documents_df(spark, rows), **options),
        "doc_id n_words n_removed kept_text",
    )


def test_keeps_first_occurrence_and_merges_spans(spark):
    rows = [
        (2, "x a b\tc d y a b c"),
        (1, "a b c d"),
        (3, "z z z z z"),
        (4, "a b"),
        (5, None),
        (6, "A b c"),
    ]
    results = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.kept_text, [tuple(span) for span in row.removed_spans]) for row in results
    ] == [
        ("a b c d", []),
        ("x y", [(1, 5), (6, 9)]),
        ("z", [(1, 5)]),
        ("a b", []),
        ("", []),
        ("A b c", []),
    ]


@pytest.mark.parametrize(("window", "minimiser"), [(1, 4), (5, 1), (5, 5), (20, 4)])
def test_matches_reference(spark, window, minimiser):
    rng = random.Random(window)
    shared_passages = [generate_text(rng, rng.randrange(10, 90)) for _ in range(8)]
    texts = [
        "\n ".join(
            rng.choice([generate_text(rng, 30), rng.choice(shared_passages)])
            for _ in range(i % 5)
        )
        for i in range(150)
    ]
    texts += [
        generate_text(rng, 3000, vocabulary=3),
        "la " * 2000,
        "do re mi " * 500,
        generate_text(rng, 40_000) * 2,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert run_substring_dedup(
        spark, rows, window=window, minimiser=minimiser
    ) == reference_substring_dedup(rows, window)


def test_fast_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [
        (doc_id, f"{'a' * 20}{doc_id % 150:04d}{'b' * 200} end")
        for doc_id in range(200)
    ]
    assert run_substring_dedup(spark, rows, window=2) == reference_substring_dedup(
        rows, 2
    )


def test_hot_minimiser_does_not_affect_results(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices(["tic", "tac"], k=300))) for doc_id in range(200)
    ]
    assert run_substring_dedup(spark, rows, minimiser=1) == reference_substring_dedup(
        rows, 20
    )


def test_hot_minimiser_windows_are_spread_across_buckets():
    rng = random.Random(4)
    ids = pa.array(range(300))
    texts = pa.array([" ".join(rng.choices(["tic", "tac"], k=60)) for _ in ids])
    partitioner = WindowPartitioner(window=20, minimiser=1, buckets=16)
    slots, loads = partitioner.loads(ids, ids, texts)
    assert loads.max() > 0.9 * loads.sum()
    _, positions, *_ = replace(partitioner, hot_slots=(slots[loads.argmax()],)).parcels(
        ids, ids, texts
    )
    assert arrays.lengths(positions).max() < 0.1 * arrays.lengths(positions).sum()


def test_windows_are_merged_and_deduplicated_before_shuffle():
    text = generate_text(random.Random(5), 5000)
    ids = pa.array(range(50))
    _, loads = WindowPartitioner(window=20, minimiser=4, buckets=16).loads(
        ids, ids, pa.array([text] * 50)
    )
    assert np.sum(loads) < 3.5 * len(text.encode())


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (8, "a b c")]
    assert run_substring_dedup(spark, rows, window=3) == {
        (7, 3, 0, "a b c"): 2,
        (8, 3, 3, ""): 1,
        (None, 3, 3, ""): 1,
    }

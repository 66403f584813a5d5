"""SimHash fingerprints and near-duplicate search match brute-force reference implementations."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fibrescout.llm import pigeonhole
from fibrescout.llm.simhash import mark_near_duplicates, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_multiset


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {}
    for doc_id in sorted(fingerprints):
        queue = [] if doc_id in labels else [doc_id]
        labels.setdefault(doc_id, doc_id)
        for node in queue:
            neighbours = [
                other
                for other in fingerprints
                if (fingerprints[other] ^ fingerprints[node]).bit_count()
                <= max_distance
            ]
            queue += [other for other in neighbours if other not in labels]
            labels.update(dict.fromkeys(neighbours, doc_id))
    return labels


def create_fingerprints_df(spark, fingerprints: np.ndarray):
    return spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)}))


def test_fingerprints_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Two WORDS"),
        (2, "É é A\tb\nc d"),
        (3, "a b c d"),
        (4, "very long " * 70_000 + "end"),
    ]
    results = with_fingerprints(create_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    assert all(
        row.fingerprint % 2**64 == reference_simhash(row.text) for row in results
    )


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " "]
    for _ in range(12):
        words = generate_text(rng, 300).split()
        for _ in range(15):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = reference_components(
        {doc_id: reference_simhash(text) for doc_id, text in rows}, 2
    )
    assert 13 < len(set(expected.values())) < 150
    assert collect_multiset(
        mark_near_duplicates(create_documents_df(spark, rows)),
        "doc_id component_id kept",
    ) == Counter((doc_id, label, doc_id == label) for doc_id, label in expected.items())


def test_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A  B  C"),
        (None, "x y z"),
        (None, "x y z"),
        (6, None),
        (7, ""),
    ]
    assert collect_multiset(
        mark_near_duplicates(create_documents_df(spark, rows)),
        "doc_id component_id kept",
    ) == Counter(
        [
            (5, 5, True),
            (5, 5, False),
            (None, 5, False),
            (None, None, True),
            (None, None, False),
        ]
        + [(6, 6, True), (7, 6, False)]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 4])
def test_finds_all_near_pairs_in_dense_clusters(spark, max_distance):
    rng = np.random.default_rng(max_distance)
    uniform = rng.integers(2**64, size=1500, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(64, size=(3, 1500), dtype=np.uint64)
    clustered = uniform >> np.uint64(40)
    fingerprints = np.unique(
        [
            uniform,
            uniform ^ flips[0] ^ flips[1],
            clustered,
            clustered ^ flips[2],
            uniform[0] ^ flips[0] ^ flips[1],
        ]
    )
    signed = fingerprints.view(np.int64)
    is_near_pair = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ) & (signed[:, None] > signed)
    expected = {
        (signed[row], signed[column]) for row, column in np.argwhere(is_near_pair)
    }
    assert (
        set(
            collect_multiset(
                pigeonhole.find_near_pairs(
                    create_fingerprints_df(spark, fingerprints), max_distance
                )
            )
        )
        == expected
    )


def test_allocation_minimises_cost():
    costs = np.random.default_rng(1).random((4, 3, 50))
    allocation, cost = pigeonhole.allocate(costs, 5)
    candidates = [
        candidate for candidate in product(range(3), repeat=4) if sum(candidate) == 5
    ]
    assert np.allclose(
        cost,
        np.min(
            [costs[range(4), candidate].sum(axis=0) for candidate in candidates], axis=0
        ),
    )
    assert np.allclose(
        cost, np.take_along_axis(costs, allocation[:, None], axis=1).sum(axis=(0, 1))
    )
    assert (allocation.sum(axis=0) == 5).all()


def test_correlated_bits_are_grouped_into_an_unprobed_partition(spark):
    rng = np.random.default_rng(2)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = rng.integers(2**64, size=5000, dtype=np.uint64) & ~np.uint64(
        correlated_mask
    )
    fingerprints[::2] |= np.uint64(correlated_mask)
    plan = pigeonhole.plan_probes(create_fingerprints_df(spark, fingerprints), 2)
    assert correlated_mask in plan.masks
    assert (
        plan.thresholds(fingerprints)[plan.masks.index(correlated_mask)] == -1
    ).all()


def test_dense_cluster_falls_back_to_full_fingerprint_probes():
    masks = (2**21 - 1, 2**42 - 2**21, 2**64 - 2**42)
    plan = pigeonhole.ProbePlan(2, masks, np.full((3, 2**16), 1e6))
    ((partitions, keys, _),) = plan.probes(np.array([12345], np.uint64))
    assert set(partitions) == {3}
    assert len(set(keys)) == 1 + 64 + 64 * 63 // 2
    assert np.bitwise_count(keys.view(np.uint64) ^ np.uint64(12345)).max() == 2

"""Test that block-based exact deduplication matches direct text comparison."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fibrescout.llm.exact_dedup import (
    _split_into_blocks,
    assign_content_ids,
    mark_exact_duplicates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import collect_multiset


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


def run_exact_dedup(spark, rows, **options) -> Counter:
    return collect_multiset(
        mark_exact_duplicates(create_documents_df(spark, rows), **options),
        "doc_id keep_id group_size kept",
    )


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    rows = [
        (4, "a b"),
        (2, "a \t\n b"),
        (3, " a b"),
        (1, "a b"),
        (5, "\r\na\x0bb"),
        (6, None),
        (7, ""),
        (8, "A b"),
    ]
    assert run_exact_dedup(spark, rows) == Counter(
        [
            (1, 1, 1, True),
            (2, 2, 2, True),
            (3, 3, 2, True),
            (4, 2, 2, False),
            (5, 3, 2, False),
            (6, 6, 2, True),
            (7, 6, 2, False),
            (8, 8, 1, True),
        ]
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 16])
def test_two_letter_alphabet_matches_reference_across_block_sizes(spark, block_bytes):
    rng = random.Random(block_bytes)
    texts = ["".join(rng.choices("aé", k=rng.randrange(9))) for _ in range(400)]
    rows = [
        *enumerate([*texts, *("a" * length for length in range(40))]),
        *EDGE_CASE_ROWS,
    ]
    assert run_exact_dedup(
        spark, rows, block_bytes=block_bytes
    ) == reference_exact_dedup(rows)


def test_distinguishes_long_texts_differing_by_one_character(spark):
    text = generate_text(random.Random(1), 30_000)
    rows = list(
        enumerate(
            [
                text,
                text + "x",
                text[:-1] + "x",
                text[:90_000] + "#" + text[90_001:],
                text,
            ]
        )
    )
    assert run_exact_dedup(spark, rows) == reference_exact_dedup(rows)


def test_content_ids_are_independent_of_partitioning(spark):
    rows = [(doc_id, "ab" * (doc_id % 7)) for doc_id in range(60)]
    first_df, second_df = (
        assign_content_ids(
            create_documents_df(spark, rows, n_partitions), block_bytes=4
        )
        for n_partitions in (1, 8)
    )
    assert collect_multiset(first_df) == collect_multiset(second_df)


def test_hot_block_is_emitted_once_per_slice():
    ids = pa.array(range(1000))
    *_, blocks = _split_into_blocks(4, ids, ids, ids, pa.array([b"hot block"] * 1000))
    assert [block for block in blocks if block is not None] == [b"hot ", b"bloc", b"k"]

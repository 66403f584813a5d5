"""Test the sharded n-gram models against an in-memory reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from fibrescout.llm import cross_entropy
from fibrescout.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def reference_cross_entropy(
    rows, target_ids, order, vocabulary_size, smoothing
) -> dict:
    tokenized_docs = [re.findall(r"[^\W_]+", (text or "").lower()) for _, text in rows]
    counts = Counter(word for words in tokenized_docs for word in words)
    frequent_words = sorted(
        (word for word in counts if counts[word] > 1),
        key=lambda word: (-counts[word], word),
    )
    vocabulary = set(frequent_words[:vocabulary_size])

    def extract_ngrams(words: list[str]) -> list[tuple]:
        padded = (
            ["<s>"] * (order - 1)
            + [word if word in vocabulary else "<unk>" for word in words]
            + ["</s>"]
        )
        return [tuple(padded[start : start + order]) for start in range(len(words) + 1)]

    def compute_loss(
        doc_ngrams: list[tuple], train_ngrams: list[tuple], target_size: int
    ) -> float:
        scale = target_size / max(len(train_ngrams), 1)
        bits = 0
        ngram_counts = Counter(
            ngram[start:] for ngram in train_ngrams for start in range(order)
        )
        context_counts = Counter(
            ngram[start:-1] for ngram in train_ngrams for start in range(order)
        )
        for ngram in doc_ngrams:
            probability = (scale * ngram_counts[ngram[-1:]] + 1) / (
                target_size + len(vocabulary) + 2
            )
            for length in range(2, order + 1):
                ngram_count = scale * ngram_counts[ngram[-length:]]
                context_count = scale * context_counts[ngram[-length:-1]]
                probability = (ngram_count + smoothing * probability) / (
                    context_count + smoothing
                )
            bits -= math.log2(probability)
        return bits / len(doc_ngrams)

    ngrams_by_doc = list(map(extract_ngrams, tokenized_docs))
    scores = {}
    for i, doc_ngrams in enumerate(ngrams_by_doc):
        train_pairs = [
            (rows[j][0], ngram)
            for j, ngrams in enumerate(ngrams_by_doc)
            if j != i
            for ngram in ngrams
        ]
        target_ngrams = [ngram for doc_id, ngram in train_pairs if doc_id in target_ids]
        losses = compute_loss(
            doc_ngrams, target_ngrams, len(target_ngrams)
        ), compute_loss(
            doc_ngrams, [ngram for _, ngram in train_pairs], len(target_ngrams)
        )
        scores[rows[i]] = (len(doc_ngrams), *losses, losses[0] - losses[1])
    return scores


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.mark.parametrize(("order", "vocabulary_size"), [(1, 1000), (2, 1000), (4, 6)])
def test_scores_match_reference(shuffling_spark, order, vocabulary_size):
    spark, rng = shuffling_spark, random.Random(order)
    rows = [
        *(
            (doc_id, generate_text(rng, doc_id, 30).title() + "...")
            for doc_id in range(40)
        ),
        *EDGE_CASE_ROWS,
    ]
    rows.append((40, generate_text(rng, 3000, 30)))
    target_ids = {*range(0, 40, 3), 9002, 9005}
    options = {"order": order, "vocabulary_size": vocabulary_size, "smoothing": 2.0}
    scored = cross_entropy_difference(
        create_documents_df(spark, rows), ids(spark, [*target_ids, 3, None]), **options
    ).collect()
    expected = reference_cross_entropy(rows, target_ids, **options)
    assert Counter(row[:2] for row in scored) == Counter(rows)
    assert all(row[2:] == pytest.approx(expected[row[:2]]) for row in scored)


@pytest.mark.parametrize("order", [2, 4])
def test_default_vocabulary_includes_all_repeated_words(shuffling_spark, order):
    spark = shuffling_spark
    filler = " ".join(f"a{i} a{i}" for i in range(66_000))
    rows = [
        (0, filler),
        (1, "zest"),
        (2, "zest"),
        (3, "zinc"),
        (4, "zinc"),
        (5, "a7 a8 once"),
    ]
    scored = cross_entropy_difference(
        create_documents_df(spark, rows), ids(spark, [0, 1]), order=order
    ).collect()
    differences = {row.doc_id: row.loss_difference for row in scored}
    assert differences[2] < differences[4]
    expected = reference_cross_entropy(rows, {0, 1}, order, None, 1000.0)
    assert len(scored) == len(rows) and all(
        row[2:] == pytest.approx(expected[row[:2]]) for row in scored
    )


def test_sharding_does_not_change_scores(shuffling_spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "_WORDS_PER_SHARD", 50)
    monkeypatch.setattr(cross_entropy, "_NGRAMS_PER_SHARD", 200)
    spark, rng = shuffling_spark, random.Random(5)
    rows = [
        *((doc_id, generate_text(rng, 3 * doc_id)) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]
    target_ids = {*range(0, 40, 3)}
    scored = cross_entropy_difference(
        create_documents_df(spark, rows), ids(spark, target_ids), order=3, smoothing=2.0
    ).collect()
    expected = reference_cross_entropy(rows, target_ids, 3, None, 2.0)
    assert len(scored) == len(rows) and all(
        row[2:] == pytest.approx(expected[row[:2]]) for row in scored
    )


def test_unlabelled_in_domain_documents_score_lowest(spark):
    # In-domain and out-of-domain documents differ only in word order.
    rng = random.Random(2)
    ordered_text = "north east south west " * 20
    rows = [
        (n, ordered_text if n % 2 else " ".join(rng.sample(ordered_text.split(), 80)))
        for n in range(200)
    ]
    scored = cross_entropy_difference(
        create_documents_df(spark, rows), ids(spark, range(1, 60, 2))
    ).filter("doc_id >= 60")
    assert all(
        (row.loss_difference < 0) == bool(row.doc_id % 2) for row in scored.collect()
    )


def test_empty_target_set_gives_zero_loss_difference(spark):
    scored = cross_entropy_difference(
        create_documents_df(spark, EDGE_CASE_ROWS), ids(spark, [])
    )
    assert [row.loss_difference for row in scored.collect()] == [0] * len(
        EDGE_CASE_ROWS
    )

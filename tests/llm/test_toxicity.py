"""Tests for exact nearest-neighbour search and toxicity scoring on held-out rows. The insults are synthetic."""

import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fibrescout.llm.block_max import BlockMaxIndex, SparseVectors
from fibrescout.llm.toxicity import calibrate, fit_toxicity
from tests.llm.corpus import create_documents_df, generate_text

INSULTS = ["grob", "snarf", "blorp", "zwackling", "zwacklers"]


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(
        np.count_nonzero(matrix, axis=1), np.nonzero(matrix)[1], matrix[matrix > 0]
    )


def create_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str, int]]:
    rng = random.Random(1)
    rows = []
    for doc_id in range(1200):
        words = generate_text(rng, rng.randrange(20, 200)).split()
        toxic = int(rng.random() < 0.15)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
        rows.append((doc_id, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = create_labels_df(
        spark, ((doc_id, toxic) for doc_id, _, toxic in corpus[:800])
    )
    return fit_toxicity(
        create_documents_df(spark, [row[:2] for row in corpus]), labels_df, neighbours=5
    )


@pytest.mark.parametrize(("block_size", "k"), [(1, 1), (4, 7), (64, 15), (16, 1000)])
def test_index_search_matches_brute_force(block_size, k):
    rng = np.random.default_rng(k)
    # Small integer weights avoid floating-point error and produce frequent ties.
    vectors = rng.integers(1, 4, (500, 40)) * (rng.random((500, 40)) < 0.08).astype(
        float
    )
    index = BlockMaxIndex(to_sparse_vectors(vectors), 40, block_size)
    for query, (terms, weights) in zip(
        vectors[:100], to_sparse_vectors(vectors).each()
    ):
        scores = vectors @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.search(terms, weights, k)
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_search_prunes_most_blocks(monkeypatch):
    vectors = np.linspace(0.01, 1, 6400)[:, None]
    index = BlockMaxIndex(to_sparse_vectors(vectors), 1)
    scored_blocks = []
    original_score_fn = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda *args: scored_blocks.extend(args[0]) or original_score_fn(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        6399,
        6398,
        6397,
    ]
    assert len(scored_blocks) < 10


def test_classifies_held_out_documents(spark, corpus, model):
    predictions = model.score(
        create_documents_df(spark, [row[:2] for row in corpus[800:]])
    ).collect()
    assert all((row.toxicity >= 0.5) == corpus[row.doc_id][2] for row in predictions)
    assert (
        np.mean([(row.toxicity - corpus[row.doc_id][2]) ** 2 for row in predictions])
        < 0.001
    )


def test_evidence_matches_nearest_neighbours_by_tf_idf_cosine(corpus, model):
    vocabulary = set(model.vocabulary.filter(model.voters.idf > 0).to_pylist())
    assert vocabulary == {*INSULTS, "zwack*"}

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter(
            term
            for term in words + [word[:5] + "*" for word in words if word[5:]]
            if term in vocabulary
        )

    doc_freq = Counter(term for _, text, _ in corpus for term in count_terms(text))

    def compute_tf_idf(text: str) -> dict[str, float]:
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(1201 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    train_vectors = [compute_tf_idf(text) for _, text, _ in corpus[:800]]
    texts = [text for _, text, _ in corpus[800:]]
    for text, evidence in zip(
        texts,
        pickle.loads(pickle.dumps(model)).score_texts(pa.array(texts))[2].to_pylist(),
    ):
        query = compute_tf_idf(text)
        cosines = [
            sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vector in train_vectors
        ]
        similarities = [neighbour["similarity"] for neighbour in evidence]
        assert similarities == pytest.approx(
            sorted(filter(None, cosines), reverse=True)[:5]
        )
        assert similarities == pytest.approx(
            [cosines[neighbour["doc_id"]] for neighbour in evidence]
        )


def test_detects_insult_at_end_of_long_text(model):
    clean_text = generate_text(random.Random(2), 100_000)
    scores, terms, _ = model.score_texts(
        pa.array([clean_text, clean_text + " «SNARF»", ""])
    )
    assert scores[0] == scores[2] < 0.05 < 0.5 < scores[1]
    assert terms.to_pylist() == [[], ["snarf"], []]


def test_fit_respects_max_examples_and_ignores_invalid_labels(spark, corpus):
    labels = [
        *((doc_id, toxic) for doc_id, _, toxic in corpus[3:]),
        (0, None),
        (1, 7),
        (None, 1),
        (5000, 1),
    ]
    small_model = fit_toxicity(
        create_documents_df(spark, [row[:2] for row in corpus]),
        create_labels_df(spark, labels * 2),
        max_examples=300,
    )
    assert len(set(small_model.example_ids)) == len(small_model.example_ids) == 300
    assert 3 <= min(small_model.example_ids) and max(small_model.example_ids) < 1200


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark, corpus):
    text = f"{generate_text(random.Random(4), 300)} harmless grob"
    rows = [*corpus[:400], *((2000 + i, f"{text} {i}", 1) for i in range(60))]
    model = fit_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]),
        create_labels_df(spark, (row[::2] for row in rows)),
    )
    assert {"grob", "harmless"} & set(model.vocabulary.to_pylist()) == {"grob"}


def test_predicts_non_toxic_without_training_examples(spark):
    docs_df = create_documents_df(spark, [(1, "grob"), (2, None)])
    assert all(
        0 < row.toxicity < 0.5
        for row in fit_toxicity(docs_df, create_labels_df(spark, []))
        .score(docs_df)
        .collect()
    )


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(3)
    raw_scores = rng.random(100_000)
    labels = rng.random(len(raw_scores)) < 1 / (1 + np.exp(4 - 6 * raw_scores))
    assert calibrate(raw_scores, labels) == pytest.approx((6, -4), abs=0.15)

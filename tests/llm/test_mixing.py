"""Test that mixture weights reach the target entropy and that sampling follows the weights."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibrescout.llm.mixing import SourceSizes, mix_sources
from tests.support import collect_multiset

SIZES = SourceSizes(np.array([100.0, 8000.0]), np.array([4.0, 1.0]))
_LENGTH_RNG = random.Random(1)
ROWS = [
    (doc_id, "word " * _LENGTH_RNG.randrange(20), source)
    for doc_id, source in enumerate(
        ["web"] * 3000 + ["books"] * 500 + [""] * 100 + [None] * 60
    )
]


def create_corpus_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_exponent_reaches_target_entropy():
    exponent = SIZES.exponent(budget=8400, target_entropy=1.5, max_epochs=100)
    weights = np.array([100, 100, 100, 100, 8000]) ** exponent
    assert -sum(p * math.log2(p) for p in weights / weights.sum()) == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = SIZES.exponent(budget=8400, target_entropy=2.3, max_epochs=3)
    assert 8400 * 100**exponent / (
        4 * 100**exponent + 8000**exponent
    ) == pytest.approx(3 * 100)


def test_unreachable_targets_clamp_exponent_or_raise():
    assert SIZES.exponent(8400, target_entropy=0.1, max_epochs=100) == 1
    assert SIZES.exponent(8400, target_entropy=9, max_epochs=100) == 0
    with pytest.raises(ValueError, match="epochs"):
        SIZES.exponent(20_000, target_entropy=None, max_epochs=2)


def test_each_source_fills_its_quota_with_even_repetition(spark):
    samples = mix_sources(
        create_corpus_df(spark), budget=30_000, target_entropy=1.5, max_epochs=10
    ).collect()
    weights = {row.source: row.weight for row in samples}
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(
        weight * math.log2(weight) for weight in weights.values()
    ) == pytest.approx(1.5)

    epochs_by_doc = defaultdict(list)
    for row in samples:
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )
    for source, weight in weights.items():
        source_samples = [row for row in samples if row.source == source]
        assert (
            0
            <= round(weight * 30_000)
            - sum(len(row.text.split()) for row in source_samples)
            < 20
        )
        n_epochs = (
            weight
            * 30_000
            / sum(len(text.split()) for _, text, name in ROWS if name == source)
        )
        assert {
            len(epochs_by_doc[doc_id]) for doc_id, _, name in ROWS if name == source
        } == {int(n_epochs), int(n_epochs) + 1}
        assert np.mean([row.position < 0.5 for row in source_samples]) == pytest.approx(
            0.5, abs=0.08
        )
    assert all(0 <= row.position <= 1 for row in samples)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample(docs, seed):
        return collect_multiset(
            mix_sources(docs, tokens=F.length("text"), seed=seed), "doc_id epoch"
        )

    assert (
        sample(create_corpus_df(spark), 1)
        == sample(create_corpus_df(spark, ROWS[::-1]).coalesce(1), 1)
        != sample(create_corpus_df(spark), 2)
    )


def test_preserves_single_source_and_drops_source_without_tokens(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "long " * 50_000, "x"),
    ]
    rows.append((4, "", "y"))
    assert collect_multiset(
        mix_sources(create_corpus_df(spark, rows)), "doc_id n_tokens epoch"
    ) == Counter([(1, 2, 0), (1, 2, 0), (None, 1, 0), (2, 0, 0), (3, 50_000, 0)])

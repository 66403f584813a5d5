"""Toxicity scoring with k-nearest neighbours (kNN) over labelled examples, using exact TF-IDF cosine similarity.

Abuse is usually a few words in an otherwise ordinary text, so kNN over the full vocabulary would match on
topic. Features are therefore restricted to the words and stems associated with the toxic label. A text with
none of these terms has no neighbours and gets a low baseline score, calibrated by cross-validation.

Fitting uses a bounded sample of labelled documents and scans all documents for document frequencies. Scoring
runs against a broadcast index of the sample and needs no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.llm.block_max import BlockMaxIndex, SparseVectors
from fibrescout.operators.grouping import first_per_group
from fibrescout.storage import drop_scratch_tables

_NUM_FOLDS = 5
_STEM_LENGTH = 5

# Minimum ratio of toxic to clean examples containing a term for it to be selected.
_TOXIC_ODDS = 3

# Count column for each (fold, label) group, indexed by ``2 * fold + toxic``.
_LABEL_FOLD_GROUPS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]

_RESULT_SCHEMA = "toxicity double, toxic_terms array<string>, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"


class KnnIndex:
    """A kNN index of labelled examples. ``idf`` is 0 for terms excluded from the features."""

    def __init__(
        self,
        frequencies: SparseVectors,
        labels: np.ndarray,
        idf: np.ndarray,
        neighbours: int,
    ):
        self.labels = labels
        self.idf = idf
        self.neighbours = neighbours
        self.index = BlockMaxIndex(frequencies.to_unit_length(idf), len(idf))

    def poll(self, frequencies: SparseVectors) -> tuple[np.ndarray, SparseVectors]:
        """Return each text's weighted share of toxic votes, and its neighbours with their similarities.

        Votes are weighted by cosine similarity. A clean vote of weight 1 is added as smoothing, so that a few
        distant neighbours cannot produce a high score.
        """
        hits = [
            self.index.search(*query, self.neighbours)
            for query in frequencies.to_unit_length(self.idf).each()
        ]
        sizes = np.array([len(rows) for rows, _ in hits], np.int64)
        rows = np.concatenate([np.empty(0, np.int32), *(rows for rows, _ in hits)])
        similarities = np.concatenate([np.empty(0), *(scores for _, scores in hits)])
        sum_per_text = partial(
            np.bincount, arrays.run_indices(sizes), minlength=len(sizes)
        )
        votes = sum_per_text(similarities * self.labels[rows]) / (
            sum_per_text(similarities) + 1
        )
        return votes, SparseVectors(sizes, rows, similarities)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by ``fit_toxicity``. It can be pickled and applied to any documents."""

    vocabulary: pa.Array
    voters: KnnIndex
    example_ids: np.ndarray
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity``, the calibrated probability of a toxic label, and columns that explain it.

        ``toxic_terms`` lists the model's terms found in the text, with stems ending in ``*``. ``evidence`` lists
        the neighbours, ordered by descending similarity and then by id. The score depends only on the full text:
        duplicate rows and rows without an id are scored normally, and null or empty texts get the baseline score.
        Other columns pass through unless their names clash with an output column. Empty input gives empty output.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return frames.add_columns(
            docs,
            lambda texts: model.value.score_texts(texts),
            _RESULT_SCHEMA,
            frames.sanitize_text(),
        )

    def score_texts(self, texts: pa.Array) -> list:
        """Compute the output columns of ``score`` for one batch of texts."""
        frequencies = term_frequencies(self.vocabulary, texts)
        votes, (sizes, rows, similarities) = self.voters.poll(frequencies)
        tfidf = frequencies.to_unit_length(self.voters.idf)
        evidence = pa.StructArray.from_arrays(
            [self.example_ids[rows], self.voters.labels[rows], similarities],
            ["doc_id", "toxic", "similarity"],
        )
        return [
            _logistic(self.slope * votes + self.intercept),
            arrays.as_lists(self.vocabulary.take(tfidf.terms), tfidf.sizes),
            arrays.as_lists(evidence, sizes),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    At most ``max_examples`` labelled ids are sampled by hash and at most ``max_terms`` terms are selected, which
    bounds the model size. Other label values and null ids are ignored. Exact duplicates and most near-duplicates
    are reduced to one example per label. With no training examples, every text gets the same score below 0.5.
    """
    if min(neighbours, max_examples, max_terms) < 1:
        raise ValueError("neighbours, max_examples and max_terms must be positive")
    examples = _sample_examples(docs, labels, max_examples)
    vocabulary, term_masks = _select_toxic_terms(examples, max_terms)
    idf = _inverse_document_frequencies(docs, vocabulary)
    ids, toxic, folds, frequencies = _collect_examples(examples, vocabulary)
    drop_scratch_tables(examples)

    # Compute out-of-fold votes. Each fold is held out of both the index and term selection to avoid leakage.
    votes = np.zeros(len(ids))
    for fold in range(_NUM_FOLDS):
        test_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        knn = KnnIndex(
            frequencies.take(train_idx),
            toxic[train_idx],
            idf * term_masks[fold],
            neighbours,
        )
        votes[test_idx], _ = knn.poll(frequencies.take(test_idx))
    knn = KnnIndex(frequencies, toxic, idf * term_masks[_NUM_FOLDS], neighbours)
    return ToxicityModel(vocabulary, knn, ids, *calibrate(votes, toxic))


def term_frequencies(vocabulary: pa.Array, texts: pa.Array) -> SparseVectors:
    """Return each text's sublinear term frequencies, ``1 + log(count)``, over the vocabulary."""
    words = arrays.split_terms(texts)
    term_ids = (
        pc.index_in(_spellings(words.distinct), vocabulary).fill_null(-1).to_numpy()
    )
    text_indices, terms, counts = _count_term_occurrences(words, term_ids)
    return SparseVectors(
        np.bincount(text_indices, minlength=len(texts)), terms, 1 + np.log(counts)
    )


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve that maps votes to probabilities (Platt scaling) and return its slope and intercept.

    One pseudo-example per class and label smoothing keep both coefficients finite.
    """
    inputs = np.column_stack([np.append(votes, [0, 1]), np.ones(len(votes) + 2)])
    is_toxic = np.append(labels, [0, 1]) == 1
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(inputs @ coefficients)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(1, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _spellings(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems. Stems are language-independent prefixes, null for short words."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "*", ""
    )
    return pa.concat_arrays(
        [
            words,
            pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LENGTH), stems, None),
        ]
    )


def _count_term_occurrences(
    words: arrays.Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (text, term) pair. ``term_ids`` maps each word and stem to its id, or -1 if it has none."""
    terms = term_ids.reshape(2, -1)[:, words.indices]
    in_vocabulary = terms >= 0
    text_indices = np.broadcast_to(arrays.run_indices(words.per_text), terms.shape)[
        in_vocabulary
    ]
    pairs, counts = np.unique(
        text_indices << 32 | terms[in_vocabulary], return_counts=True
    )
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32), counts


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a materialized sample of labelled examples with columns ``id``, ``toxic``, ``fold`` and ``text``.

    Examples are deduplicated by MinHash and label, since duplicates would make every rare word in a text look toxic.
    """
    texts = frames.select_keyed_texts(docs)
    id_labels = (
        labels.select(
            F.col("doc_id").cast("long").alias("id"),
            F.col("toxic").try_cast("int").alias("toxic"),
        )
        .filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id", "semi")
        .withColumn("lot", F.xxhash64("id") / 2.0**64 + 0.5)
    )
    # Pre-filter by hash before the limit; otherwise every partition would send a full sample to a single task.
    id_labels = frames.materialize(id_labels, "toxicity-labels")
    sample = (
        id_labels.filter(F.col("lot") * id_labels.count() < 2 * max_examples + 100)
        .orderBy("lot", "id")
        .limit(max_examples)
    )
    labelled = frames.add_columns(
        texts.join(F.broadcast(sample), "id"), _compute_minhashes, "family long", "text"
    )
    examples = first_per_group(labelled, ["family", "toxic"], frames.KEY)
    fold = F.pmod(F.hash("family"), F.lit(_NUM_FOLDS)).alias("fold")
    materialized = frames.materialize(
        examples.select("id", "toxic", fold, "text"), "toxicity-examples"
    )
    drop_scratch_tables(id_labels)
    return materialized


def _compute_minhashes(texts: pa.Array) -> list:
    """Compute each text's MinHash over five-word shingles. Near-duplicates usually get the same value."""

    def minhash(words: list[bytes]) -> int:
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(min(5, len(words)))))
        )
        return min(map(xxhash.xxh3_64_intdigest, shingles), default=0) >> 1

    return [
        [minhash(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()]
    ]


def _select_toxic_terms(
    examples: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return toxic terms and their selection masks. Mask row ``fold`` holds out that fold; the last uses all folds."""
    grouped = examples.select(
        (2 * F.col("fold") + F.col("toxic")).alias("group"), "text"
    )
    sizes = dict(grouped.groupBy("group").count().collect())
    schema = "term string, " + ", ".join(
        f"{group} long" for group in _LABEL_FOLD_GROUPS
    )
    counts = (
        frames.map_slices(grouped, _count_by_group, schema)
        .groupBy("term")
        .sum()
        .toDF("term", *_LABEL_FOLD_GROUPS)
    )
    counts = frames.materialize(
        counts.filter(sum(map(F.col, _LABEL_FOLD_GROUPS)) > 1), "toxicity-terms"
    )

    # Multiple-testing threshold: roughly the largest G statistic expected by chance among this many terms.
    threshold = 2 * math.log(counts.count() + 1)
    g_stats = []
    for held_out in range(_NUM_FOLDS + 1):
        clean, toxic = (
            [2 * fold + label for fold in range(_NUM_FOLDS) if fold != held_out]
            for label in (0, 1)
        )
        doc_freqs = [
            sum(F.col(_LABEL_FOLD_GROUPS[group]) for group in groups)
            for groups in (clean, toxic)
        ]
        g_stats.append(
            _toxic_g_statistic(
                *doc_freqs,
                *(
                    sum(sizes.get(group, 0) for group in groups)
                    for groups in (clean, toxic)
                ),
            )
        )
    scored = counts.filter(sum(map(F.col, _LABEL_FOLD_GROUPS[1::2])) > 1).select(
        "term", F.array(*g_stats).alias("leanings")
    )
    max_g_stat = F.array_max("leanings")
    terms = (
        scored.filter(max_g_stat > threshold)
        .orderBy(max_g_stat.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    drop_scratch_tables(counts)
    term_masks = (
        np.array([row.leanings for row in terms]).reshape(-1, _NUM_FOLDS + 1).T
        > threshold
    )
    return pa.array([row.term for row in terms], pa.string()), term_masks


def _count_by_group(groups: pa.Array, texts: pa.Array) -> list:
    """Return each term in a batch with its document frequency per group."""
    words = arrays.split_terms(texts)
    encoded = _spellings(words.distinct).dictionary_encode()
    text_indices, terms, _ = _count_term_occurrences(
        words, encoded.indices.fill_null(-1).to_numpy()
    )
    group_ids = groups.to_numpy()[text_indices]
    n_terms = len(encoded.dictionary)
    counts = [
        np.bincount(terms[group_ids == group], minlength=n_terms)
        for group in range(len(_LABEL_FOLD_GROUPS))
    ]
    return [encoded.dictionary, *counts]


def _toxic_g_statistic(
    clean: Column, toxic: Column, total_clean: int, total_toxic: int
) -> Column:
    """Return a term's G statistic, or 0 unless it meets ``_TOXIC_ODDS`` and is overrepresented in toxic examples."""

    def sum_xlogx(*cells: Column) -> Column:
        return sum(cell * F.log(F.greatest(cell, F.lit(1))) for cell in cells)

    total = total_clean + total_toxic
    cells = sum_xlogx(
        clean, toxic, total_clean - clean, total_toxic - toxic, F.lit(total)
    )
    margins = sum_xlogx(
        clean + toxic, total - clean - toxic, F.lit(total_clean), F.lit(total_toxic)
    )
    is_toxic_term = (toxic >= _TOXIC_ODDS * clean) & (
        toxic * total_clean > clean * total_toxic
    )
    return F.when(is_toxic_term, 2 * (cells - margins)).otherwise(0.0)


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute smoothed IDF over all documents. An extra counter after the last term tracks the document count."""

    def count_documents(texts: pa.Array) -> list:
        doc_freqs = np.bincount(
            term_frequencies(vocabulary, texts).terms, minlength=len(vocabulary)
        )
        return [np.arange(len(vocabulary) + 1), np.append(doc_freqs, len(texts))]

    counts = (
        frames.map_slices(
            docs.select(frames.sanitize_text()), count_documents, "term long, n long"
        )
        .groupBy("term")
        .sum("n")
    )
    terms, totals = (column.to_numpy() for column in counts.toArrow().columns)
    doc_freqs = np.bincount(terms, totals, len(vocabulary) + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _collect_examples(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, SparseVectors]:
    """Collect the examples' ids, labels, folds and term frequencies to the driver, sorted by id."""

    def vectorize(texts: pa.Array) -> list:
        sizes, terms, weights = term_frequencies(vocabulary, texts)
        return [arrays.as_lists(terms, sizes), arrays.as_lists(weights, sizes)]

    vectors = frames.add_columns(
        examples, vectorize, "terms array<int>, weights array<double>", "text"
    ).drop("text")
    table = vectors.toArrow().sort_by([("id", "ascending"), ("fold", "ascending")])
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    frequencies = SparseVectors(arrays.lengths(table["terms"]), terms, weights)
    return (
        table["id"].to_numpy(),
        table["toxic"].to_numpy(),
        table["fold"].to_numpy(),
        frequencies,
    )

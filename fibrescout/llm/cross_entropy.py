"""Cross-entropy difference: how much better a target-domain model predicts a text than a model of the whole corpus.

The two n-gram models are matched (Moore and Lewis, "Intelligent selection of language model training data", 2010).
They share a vocabulary, order and smoothing, and the background counts are scaled down to the size of the target.
Scoring is leave-one-out: a document's own n-gram counts are subtracted from both models before it is scored.

All word and n-gram counts are exact. The vocabulary and the counts grow with the corpus, so they are sharded
rather than collected or broadcast. Documents are tokenized once, in blocks. Each block queries the shards for the
token ids of its distinct words, and then for the counts of its distinct n-grams, so even the most frequent key
is sent only once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.session import default_settings
from fibrescout.storage import drop_scratch_tables

# An n-gram is bit-packed into as many 64-bit limbs as its token ids need, with the last token in the lowest bits.
# Token ids start at 1, so 0 represents the empty n-gram.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
MAX_ORDER = 4

_WORDS_PER_SHARD = 2**19
_NGRAMS_PER_SHARD = 2**19

# Each block or shard is one row of 1 MB or more, so Spark's default batches of thousands of rows would hold whole files.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(arrays.SLICE_BYTES),
}

_BLOCK_SCHEMA = "ids array<long>, variants array<long>, in_target array<boolean>, n_tokens long, packed binary"
_MESSAGE_SCHEMA = "shard long, block long, packed binary"
_SCORE_SCHEMA = "id long, variant long, n_tokens long, target_loss double, background_loss double, loss_difference double"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    vocabulary_size: int | None = None,
    smoothing: float = 1000.0,
) -> DataFrame:
    """Score every document against the target set: the documents whose ``doc_id`` is in ``target_ids``.

    Adds ``n_tokens``, ``target_loss`` and ``background_loss`` (in bits per token), and their ``loss_difference``,
    where lower means closer to the target. Tokens are lowercased alphanumeric runs, plus an end-of-text token.
    The vocabulary contains every word that occurs at least twice; all others map to a single unknown token. Set
    ``vocabulary_size`` to keep only the most frequent words, with ties broken lexicographically. ``smoothing`` is
    the pseudo-count weight given to the next lower-order model.

    Null and empty texts are scored on the end-of-text token alone, and long texts are not truncated. Duplicate rows
    are each counted and get the same score. Rows with a null id are never targets, and with no targets every
    difference is 0. Other columns pass through unless they share an output column's name. Empty input gives empty output.
    """
    if not (1 <= order <= MAX_ORDER and (vocabulary_size or 0) >= 0 and smoothing > 0):
        raise ValueError(
            f"order must be 1 to {MAX_ORDER}, vocabulary_size not negative, smoothing positive"
        )
    local_blocks = _build_local_vocab_blocks(docs, target_ids)
    with default_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        blocks, n_words, token_bits = _build_global_vocab_blocks(
            local_blocks, vocabulary_size
        )
        drop_scratch_tables(local_blocks)
        n_symbols = n_words + _FIRST_WORD - 1
        max_ngrams = n_symbols + min(
            _total(blocks, "n_tokens") * (order - 1), n_symbols**order
        )
        # Every block sends a message to every shard, so use only as many shards as the counts require.
        models = _Models(
            order,
            n_symbols,
            token_bits,
            smoothing,
            shards=max_ngrams // _NGRAMS_PER_SHARD + 1,
        )
        scores = _scores(blocks, models)
    drop_scratch_tables(blocks)
    return frames.join_results(docs, scores)


def _scores(blocks: DataFrame, models: "_Models") -> DataFrame:
    """Score all documents in the blocks and materialize the result."""
    partial_counts = frames.map_partitions(
        blocks, partial(models.send, with_counts=True), _MESSAGE_SCHEMA
    )
    aggregated = frames.map_groups(
        partial_counts,
        "shard",
        partial(_aggregate_ngram_counts, models.limbs),
        _MESSAGE_SCHEMA,
    )
    counts = frames.materialize(aggregated, "ngram-counts")
    requests = frames.map_partitions(
        blocks, partial(models.send, with_counts=False), _MESSAGE_SCHEMA
    )
    # A shard's counts row has a null block id, so it sorts immediately before that shard's requests.
    messages = (
        counts.union(requests)
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("block"))
    )
    replies = frames.map_partitions(
        messages, partial(_lookup_ngram_counts, models.limbs), _MESSAGE_SCHEMA
    )
    scored = frames.map_groups(
        union_by_name([blocks, replies]), "block", models.score, _SCORE_SCHEMA
    )
    scores = frames.materialize(
        scored.dropDuplicates(list(frames.KEY)), "cross-entropy"
    )
    drop_scratch_tables(counts)
    return scores


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _build_local_vocab_blocks(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Tokenize documents into materialized blocks, each with its own vocabulary (``words``) and local token ids."""
    targets = target_ids.select(
        F.col("doc_id").cast("long").alias("id"), F.lit(True).alias("in_target")
    ).distinct()
    # The target set grows with the corpus, so avoid a broadcast join.
    flagged = skew_join(
        frames.select_keyed_texts(docs), targets.hint("merge"), ["id"], "left"
    ).fillna({"in_target": False})
    schema = f"{_BLOCK_SCHEMA}, n_words long, words binary"
    blocks = frames.map_slices(
        flagged.select(*frames.KEY, "in_target", "text"), _encode_block, schema
    )
    return frames.materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )


def _encode_block(
    ids: pa.Array, variants: pa.Array, in_target: pa.Array, texts: pa.Array
) -> list:
    """Encode a slice of documents as a single row, appending a boundary token to each document."""
    words = arrays.split_terms(texts)
    tokens = np.insert(words.indices + _FIRST_WORD, words.per_text.cumsum(), _BOUNDARY)
    list_columns = (
        arrays.as_lists(column, np.array([len(texts)]))
        for column in (ids, variants, in_target)
    )
    packed_words = _pack_words(
        words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return [
        *list_columns,
        [len(tokens)],
        [_pack(tokens[None])],
        [len(words.distinct)],
        [packed_words],
    ]


def _build_global_vocab_blocks(
    local_blocks: DataFrame, vocabulary_size: int | None
) -> tuple[DataFrame, int, int]:
    """Re-encode blocks with global token ids. Return the materialized blocks, vocabulary size and bits per token id."""
    shards = _total(local_blocks, "n_words") // _WORDS_PER_SHARD + 1
    messages = frames.map_partitions(
        local_blocks,
        partial(_emit_word_counts, shards),
        f"{_MESSAGE_SCHEMA}, words binary",
    )
    first_unwanted = None
    if vocabulary_size is not None:
        repeated_words = frames.map_groups(
            messages, "shard", _list_repeated_words, "word binary, n long"
        )
        first_unwanted = (
            repeated_words.orderBy(F.desc("n"), "word").offset(vocabulary_size).first()
        )
    assign = partial(_assign_token_ids, shards, first_unwanted)
    replies = frames.materialize(
        frames.map_groups(
            messages, "shard", assign, f"{_MESSAGE_SCHEMA}, n_words long"
        ),
        "word-numbers",
    )
    n_words, max_shard_words = (
        value or 0 for value in replies.agg(F.sum("n_words"), F.max("n_words")).first()
    )

    blocks_and_replies = union_by_name(
        [local_blocks, replies.filter("block IS NOT NULL")]
    )
    remapped = frames.map_groups(
        blocks_and_replies,
        "block",
        partial(_remap_token_ids, shards),
        f"{_BLOCK_SCHEMA}, block long",
    )
    blocks = frames.materialize(remapped, "token-blocks")
    drop_scratch_tables(replies)
    return blocks, n_words, (_FIRST_WORD + max_shard_words * shards).bit_length()


def _words_by_shard(
    row: dict, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct words sorted by shard, with their shard ids and local token ids."""
    words = _unpack_words(row["words"])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shard_ids = (hashes % shards).astype(np.min_scalar_type(shards))
    shard_order = np.argsort(shard_ids, kind="stable")
    return (
        np.array(words, object)[shard_order],
        shard_ids[shard_order],
        shard_order + _FIRST_WORD,
    )


def _emit_word_counts(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield one message per block and shard, containing the block's words for that shard and their counts."""
    for row in _rows(batches):
        words, shard_ids, local_ids = _words_by_shard(row, shards)
        counts = np.bincount(_unpack(row["packed"], 1)[0])[local_ids]
        shard_starts = np.flatnonzero(arrays.flag_run_starts(shard_ids))
        parts = [
            slice(*bounds) for bounds in pairwise([*shard_starts.tolist(), len(words)])
        ]
        packed = [_pack(counts[None, part]) for part in parts]
        yield [
            shard_ids[shard_starts],
            [row["block"]] * len(parts),
            packed,
            [_pack_words(words[part]) for part in parts],
        ]


def _count_words(messages: list[dict]) -> tuple[arrays.Words, pa.Table]:
    """Return one shard's words and a table of those occurring at least twice, sorted by descending count, then word."""
    words = arrays.Words.of(
        pa.array(
            (_unpack_words(row["words"]) for row in messages),
            pa.list_(pa.large_binary()),
        )
    )
    totals = np.bincount(
        words.indices, np.hstack([_unpack(row["packed"], 1)[0] for row in messages])
    )
    word_counts = pa.table(
        {
            "word": words.distinct,
            "n": totals.astype(np.int64),
            "index": np.arange(len(totals)),
        }
    )
    return words, word_counts.filter(totals > 1).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )


def _list_repeated_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    _, repeated_words = _count_words(list(_rows(batches)))
    yield [repeated_words["word"].to_pylist(), repeated_words["n"].to_numpy()]


def _assign_token_ids(
    shards: int, first_unwanted: Row | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the global token ids for each of a shard's messages, then a null-block row with its vocabulary size.

    Ids are interleaved across shards, so no coordination is needed. Frequent words get low ids, which compress better.
    """
    messages = list(_rows(batches))
    shard = messages[0]["shard"]
    words, vocab = _count_words(messages)
    if first_unwanted is not None:
        cutoff_word, cutoff_count = first_unwanted
        vocab = vocab.filter(
            (pc.field("n") > cutoff_count)
            | (pc.field("n") == cutoff_count) & (pc.field("word") < cutoff_word)
        )
    token_ids = np.full(len(words.distinct), _UNKNOWN)
    token_ids[vocab["index"].to_numpy()] = (
        _FIRST_WORD + shard + shards * np.arange(len(vocab))
    )
    packed = [
        _pack(part[None])
        for part in np.split(token_ids[words.indices], words.per_text.cumsum()[:-1])
    ]
    yield [
        [shard] * len(packed),
        [row["block"] for row in messages],
        packed,
        [None] * len(packed),
    ]
    yield [[shard], [None], [None], [len(vocab)]]


def _remap_token_ids(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Replace one block's local token ids with the global ids from the shard replies."""
    row, *replies = _read_block_and_replies(batches)
    *_, local_ids = _words_by_shard(row, shards)
    local_to_global = np.arange(_FIRST_WORD + len(local_ids))
    if replies:
        local_to_global[local_ids] = np.hstack(
            [_unpack(reply["packed"], 1)[0] for reply in replies]
        )
    row["packed"] = _pack(local_to_global[_unpack(row["packed"], 1)])
    yield [
        [row[name]]
        for name in ("ids", "variants", "in_target", "n_tokens", "packed", "block")
    ]


class _NgramBlock:
    """A block's distinct n-grams, sorted by shard, with an index of the n-grams that end at each token."""

    def __init__(self, row: dict, models: "_Models"):
        tokens = _unpack(row["packed"], 1)[0].view(np.uint64)
        self.sizes = np.diff(np.flatnonzero(tokens == _BOUNDARY), prepend=-1)
        self.owner, self.position = arrays.run_indices(
            self.sizes
        ), arrays.concat_ranges(0, self.sizes)
        self.in_target = np.array(row["in_target"])[self.owner]

        ngram_limbs = np.zeros((models.limbs, len(tokens)), np.uint64)
        distinct = [_from_limbs(np.zeros((models.limbs, 1), np.uint64))]
        indices = [np.zeros(len(tokens), np.int64)]
        for lag in range(models.order):
            limb, slot = divmod(lag, 64 // models.token_bits)
            lagged_tokens = np.where(
                self.position >= lag, np.roll(tokens, lag), _BOUNDARY
            )
            ngram_limbs[-1 - limb] |= lagged_tokens << models.token_bits * slot
            unique_ngrams, inverse = np.unique(
                _from_limbs(ngram_limbs), return_inverse=True
            )
            indices.append(inverse + sum(map(len, distinct)))
            distinct.append(unique_ngrams)

        ngrams = np.concatenate(distinct)
        hashes = reduce(
            lambda acc, limb: arrays.mix64(acc ^ limb), _to_limbs(ngrams), 0
        )
        shard_ids = (hashes % models.shards).astype(np.min_scalar_type(models.shards))
        shard_order = np.argsort(shard_ids, kind="stable")
        inverse_order = np.empty(len(ngrams), np.int64)
        inverse_order[shard_order] = np.arange(len(ngrams))
        self.ngrams = ngrams[shard_order]
        self.shard_of = shard_ids[shard_order]
        self.which = inverse_order[np.array(indices)]

    def counts(self) -> list[np.ndarray]:
        """Count each distinct n-gram in the block's target documents and in all of its documents."""
        index_sets = (self.which[:, self.in_target], self.which)
        return [
            np.bincount(indices.ravel(), minlength=len(self.ngrams))
            for indices in index_sets
        ]

    def own_counts(self, length: int) -> np.ndarray:
        """Return the within-document count of the n-gram of the given length that ends at each token."""
        if not length:
            return self.sizes[self.owner]
        doc_ngram_keys = self.owner * len(self.ngrams) + self.which[length]
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


@dataclass(frozen=True)
class _Models:
    order: int
    symbols: int
    token_bits: int
    smoothing: float
    shards: int

    @property
    def limbs(self) -> int:
        """Number of 64-bit limbs needed to encode an n-gram."""
        return (self.order - 1) // (64 // self.token_bits) + 1

    def send(
        self, batches: Iterator[pa.RecordBatch], with_counts: bool
    ) -> Iterator[list]:
        """Yield one message per block and shard, containing the block's n-grams for that shard."""
        for row in _rows(batches):
            block = _NgramBlock(row, self)
            columns = [block.ngrams, *(block.counts() if with_counts else [])]
            shard_starts = np.flatnonzero(arrays.flag_run_starts(block.shard_of))
            bounds = pairwise([*shard_starts.tolist(), len(block.ngrams)])
            packed = [
                _pack_sorted(*(column[start:end] for column in columns))
                for start, end in bounds
            ]
            yield [block.shard_of[shard_starts], [row["block"]] * len(packed), packed]

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Score one block's documents using the n-gram counts in the shard replies."""
        row, *replies = _read_block_and_replies(batches)
        block = _NgramBlock(row, self)
        totals = np.hstack([_unpack(reply["packed"], 2) for reply in replies])
        membership = np.array([block.in_target, np.ones_like(block.in_target)])

        def leave_one_out_counts(length: int) -> np.ndarray:
            return totals[:, block.which[length]] - membership * block.own_counts(
                length
            )

        # A context's count is the count of the shorter n-gram ending at the previous token. The start-of-document
        # context occurs once per document, so it uses the count of the document's final boundary token.
        is_start = block.position == 0
        previous = np.arange(len(is_start)) - 1 + is_start * block.sizes[block.owner]
        n_tokens = leave_one_out_counts(0)
        counts = leave_one_out_counts(1)
        doc_counts = counts[:, previous]
        scale = n_tokens[0] / np.maximum(n_tokens, 1)
        probability = (scale * counts + 1) / (scale * n_tokens + self.symbols)
        for length in range(2, self.order + 1):
            context_counts = np.where(is_start, doc_counts, counts[:, previous])
            counts = leave_one_out_counts(length)
            probability = (scale * counts + self.smoothing * probability) / (
                scale * context_counts + self.smoothing
            )

        target_loss, background_loss = (
            np.bincount(block.owner, bits) / block.sizes
            for bits in -np.log2(probability)
        )
        yield [
            row["ids"],
            row["variants"],
            block.sizes,
            target_loss,
            background_loss,
            target_loss - background_loss,
        ]


def _aggregate_ngram_counts(
    limbs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Sum the target and background counts of one shard's n-grams, merging its messages incrementally."""
    ngrams, counts, shard = (
        _from_limbs(np.empty((limbs, 0), np.uint64)),
        np.empty((2, 0), np.int64),
        None,
    )
    for batch in batches:
        shard = batch["shard"][:1]
        for part in arrays.iter_slices(arrays.lengths(batch["packed"])):
            tables = [
                _unpack_sorted(packed, limbs, 2)
                for packed in batch["packed"][part].to_pylist()
            ]
            ngrams, inverse = np.unique(
                np.concatenate([ngrams, *(keys for keys, _ in tables)]),
                return_inverse=True,
            )
            counts = np.array(
                [
                    np.bincount(inverse, row)
                    for row in np.hstack([counts, *(values for _, values in tables)])
                ]
            )
    yield [shard, [None], [_pack_sorted(ngrams, *counts)]]


def _lookup_ngram_counts(
    limbs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Look up the n-gram counts for each request, keeping one shard in memory at a time."""
    for batch in batches:
        replies = []
        for row in _rows([batch]):
            if row["block"] is None:
                ngrams, counts = _unpack_sorted(row["packed"], limbs, 2)
            else:
                replies.append(
                    _pack(
                        counts[
                            :,
                            np.searchsorted(
                                ngrams, _unpack_sorted(row["packed"], limbs, 0)[0]
                            ),
                        ]
                    )
                )
        request_keys = batch.select(["shard", "block"]).drop_null()
        yield [*request_keys.columns, replies]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in arrays.iter_slices(arrays.lengths(batch["packed"])):
            yield from batch[part].to_pylist()


def _read_block_and_replies(batches: Iterator[pa.RecordBatch]) -> list[dict]:
    return sorted(
        _rows(batches), key=lambda row: -1 if row["shard"] is None else row["shard"]
    )


def _from_limbs(limbs: np.ndarray) -> np.ndarray:
    """Combine limb rows, most significant first, into sortable n-gram keys: integers for one limb, otherwise bytes."""
    return (
        limbs[0]
        if len(limbs) == 1
        else np.ascontiguousarray(limbs.T, ">u8").ravel().view(f"S{8 * len(limbs)}")
    )


def _to_limbs(ngrams: np.ndarray) -> np.ndarray:
    limbs = ngrams.itemsize // 8
    return (
        ngrams[None]
        if limbs == 1
        else ngrams.view(">u8").reshape(-1, limbs).T.astype(np.uint64)
    )


def _pack_words(words: np.ndarray) -> bytes:
    return zstandard.compress(b" ".join(words.tolist()), 1)


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split()


def _pack(columns: np.ndarray) -> bytes:
    """Compress arrays of small integers, splitting them into byte planes first so that zero bytes are contiguous."""
    byte_view = (
        np.ascontiguousarray(columns, "<i8").view(np.uint8).reshape(len(columns), -1, 8)
    )
    return zstandard.compress(byte_view.transpose(0, 2, 1).tobytes(), 1)


def _unpack(packed: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        n_columns, 8, -1
    )
    return (
        np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
        .view("<i8")
        .reshape(n_columns, -1)
    )


def _pack_sorted(ngrams: np.ndarray, *counts: np.ndarray) -> bytes:
    """Delta-encode the limbs of ascending n-grams and compress them along with any count columns."""
    deltas = np.diff(_to_limbs(ngrams).view(np.int64), prepend=0)
    return _pack(np.array([*deltas, *(column.astype(np.int64) for column in counts)]))


def _unpack_sorted(
    packed: bytes, limbs: int, n_counts: int
) -> tuple[np.ndarray, np.ndarray]:
    columns = _unpack(packed, limbs + n_counts)
    return _from_limbs(columns[:limbs].cumsum(axis=1).view(np.uint64)), columns[limbs:]

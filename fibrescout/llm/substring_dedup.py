"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is its word n-gram with the lowest hash, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser and are shuffled to its bucket as a single string, a super-k-mer.
This cuts shuffle volume from 20x the words in the corpus to about 3x. Each bucket is then sorted independently.
Hashes are used only for partitioning and candidate selection; windows are compared byte for byte.

Two measures limit bucket skew. Super-k-mers are deduplicated map-side within each slice, so only the text of the
first occurrence is shuffled. A first pass also detects minimisers that are still too frequent, and their windows
are partitioned individually by full window hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.llm.frames import KEY

# Load is measured per slot rather than per bucket, so redistributing a hot minimiser affects few others.
_SLOTS_PER_BUCKET = 8

# A slot is hot if its size exceeds both _HOT_FACTOR times the average text bytes per bucket and _HOT_BYTES.
_HOT_FACTOR, _HOT_BYTES = 4, 2**16

# Highly repetitive text never changes minimiser. Capping the windows per super-k-mer splits it into duplicate chunks.
_MAX_WINDOWS = 256

_SPAN_COLUMNS = (*KEY, "start", "end")
_PASSAGE_BATCH_SCHEMA = (
    "bucket long, "
    + ", ".join(f"{name} array<long>" for name in _SPAN_COLUMNS)
    + ", strings binary"
)
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
_RESULT_SCHEMA = "kept_text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    minimiser: int = 4,
    bucket_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document, then by position. Words are split on ASCII whitespace and compared
    without normalisation. Adds ``kept_text`` (the remaining words, joined with single spaces), ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based word positions, end exclusive).

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Null ids sort last.
    Rows with the same id and text are treated as one document and get the same result. Other columns are preserved
    unless they share a name with an output column. Empty input yields empty output. ``minimiser`` (length in words)
    and ``bucket_bytes`` (text bytes per bucket) only affect partitioning.
    """
    spans_df = find_repeated_spans(
        docs, window=window, minimiser=minimiser, bucket_bytes=bucket_bytes
    )
    doc_spans_df = spans_df.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed_spans")
    )
    return frames.add_columns(
        frames.join_results(docs, doc_spans_df),
        _remove_spans,
        _RESULT_SCHEMA,
        "removed_spans",
        frames.sanitize_text(),
    )


def find_repeated_spans(
    docs: DataFrame, *, window: int, minimiser: int, bucket_bytes: int
) -> DataFrame:
    """Return the ``KEY``, ``start`` and ``end`` of word spans covering all duplicates. Spans may overlap."""
    if min(window, minimiser, bucket_bytes) < 1:
        raise ValueError("window, minimiser and bucket_bytes must be positive")
    texts_df = frames.select_keyed_texts(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        -(-total_bytes // bucket_bytes),
        8 * frames.get_shuffle_partitions(docs.sparkSession),
    )
    partitioner = WindowPartitioner(window, min(minimiser, window), n_buckets)

    # Each byte is emitted at most ``window`` times, so at most ``n_buckets * window / _HOT_FACTOR`` slots are hot.
    slot_loads_df = (
        frames.map_slices(texts_df, partitioner.loads, "slot long, load long")
        .groupBy("slot")
        .agg(F.sum("load"))
    )
    hot_slots_df = slot_loads_df.filter(
        F.col("sum(load)") > max(_HOT_FACTOR * total_bytes // n_buckets, _HOT_BYTES)
    )
    partitioner = replace(
        partitioner,
        hot_slots=tuple(row.slot for row in hot_slots_df.select("slot").collect()),
    )

    passages_df = frames.map_slices(
        texts_df, partitioner.parcels, _PASSAGE_BATCH_SCHEMA
    )
    return frames.materialize(
        frames.map_groups(passages_df, "bucket", partitioner.repeats, _SPAN_SCHEMA),
        "repeated-spans",
    )


class _Passages(NamedTuple):
    """Sequences of space-terminated words. ``places`` holds one row of ``_SPAN_COLUMNS`` values per sequence."""

    strings: pa.Array
    places: np.ndarray

    def take(self, indices: np.ndarray) -> "_Passages":
        return _Passages(self.strings.take(indices), self.places[indices])

    def followed_by(self, other: "_Passages") -> "_Passages":
        return _Passages(
            pa.concat_arrays([self.strings, other.strings]),
            np.vstack([self.places, other.places]),
        )

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate by sorting. Return the index of each string's first occurrence and the spans of later ones."""
        table = pa.table([self.strings, *self.places.T], ["string", *_SPAN_COLUMNS])
        order = pc.sort_indices(
            table, [(name, "ascending") for name in table.column_names]
        ).to_numpy()
        strings, spans = self.take(order)
        is_run_start = np.ones(len(order), bool)
        is_run_start[1:] = pc.not_equal(strings[1:], strings[:-1])
        run_starts, run_lengths = arrays.find_runs(is_run_start)
        return (
            order[run_starts],
            spans[
                (spans != np.repeat(spans[run_starts], run_lengths, axis=0)).any(axis=1)
            ],
        )


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns all occurrences of a window to the same bucket and finds the duplicates within each bucket."""

    window: int
    minimiser: int
    buckets: int
    hot_slots: tuple[int, ...] = ()

    def loads(self, ids: pa.Array, variants: pa.Array, texts: pa.Array) -> list:
        """Return the number of bytes a slice would send to each slot."""
        slots, passages, _ = self._travellers(ids, variants, texts)
        unique_slots, slot_indices = np.unique(slots, return_inverse=True)
        return [
            unique_slots,
            np.bincount(slot_indices, arrays.lengths(passages.strings)).astype(
                np.int64
            ),
        ]

    def parcels(self, ids: pa.Array, variants: pa.Array, texts: pa.Array) -> list:
        """Pack a slice into one row of spans and compressed strings per target bucket.

        Duplicates already found within the slice are emitted with an empty string and bucketed by document id.
        """
        slots, passages, duplicate_spans = self._travellers(ids, variants, texts)
        passages = passages.followed_by(
            _Passages(
                pa.array([b""] * len(duplicate_spans), pa.binary()), duplicate_spans
            )
        )
        buckets = (
            np.concatenate(
                [
                    slots,
                    self._slots(arrays.mix64(duplicate_spans[:, 0].view(np.uint64))),
                ]
            )
            % self.buckets
        )
        order = np.argsort(buckets, kind="stable")
        strings, spans = passages.take(order)
        run_starts, run_lengths = arrays.find_runs(
            arrays.flag_run_starts(buckets[order])
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(joined)
            for joined in pc.binary_join(
                arrays.as_lists(strings, run_lengths), b"\n"
            ).to_pylist()
        ]
        return [
            buckets[order][run_starts],
            *(arrays.as_lists(column, run_lengths) for column in spans.T),
            compressed,
        ]

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the duplicate spans of one bucket. Deduplicates after every batch, so each string is stored once."""
        seen = _Passages(
            pa.array([], pa.binary()), np.empty((0, len(_SPAN_COLUMNS)), np.int64)
        )
        for batch in batches:
            passages = _unpack_passages(batch)
            is_known_duplicate = arrays.lengths(passages.strings) == 0
            seen = seen.followed_by(passages.take(np.flatnonzero(~is_known_duplicate)))
            first_indices, duplicate_spans = seen.settle()
            seen = seen.take(first_indices)
            yield _merge_spans(
                np.vstack([passages.places[is_known_duplicate], duplicate_spans])
            ).T
        yield _merge_spans(self._suspect_windows(seen).settle()[1]).T

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self.buckets * _SLOTS_PER_BUCKET)).astype(np.int64)

    def _travellers(
        self, ids: pa.Array, variants: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, _Passages, np.ndarray]:
        """Return the slots and distinct super-k-mers of a slice, plus the spans of their duplicates."""
        words = arrays.split_words(texts.cast(pa.string()))
        data, offsets = arrays.concat_bytes(
            pc.binary_join_element_wise(words.flatten(), "", " ")
        )
        windows_per_doc = np.maximum(arrays.lengths(words) - self.window + 1, 0)
        doc_indices = arrays.run_indices(windows_per_doc)
        positions = arrays.concat_ranges(0, windows_per_doc)
        word_indices = arrays.offsets(arrays.lengths(words))[doc_indices] + positions

        hashes = _span_hashes(
            data, offsets[: -self.minimiser], offsets[self.minimiser :]
        )
        slots = self._slots(
            _sliding_minimum(hashes, self.window - self.minimiser + 1)[word_indices]
        )
        hot_indices = np.flatnonzero(np.isin(slots, np.array(self.hot_slots, np.int64)))
        hot_windows = arrays.slice_bytes(
            data,
            offsets[word_indices[hot_indices]],
            offsets[word_indices[hot_indices] + self.window],
        )
        slots[hot_indices] = self._slots(
            np.fromiter(map(xxhash.xxh3_64_intdigest, hot_windows), np.uint64)
        )

        run_starts, run_lengths = arrays.find_runs(
            arrays.flag_run_starts(slots) | (positions % _MAX_WINDOWS == 0)
        )
        doc_indices = doc_indices[run_starts]
        positions = positions[run_starts]
        word_indices = word_indices[run_starts]
        n_words = run_lengths + self.window - 1
        passages = _Passages(
            pa.array(
                arrays.slice_bytes(
                    data, offsets[word_indices], offsets[word_indices + n_words]
                ),
                pa.binary(),
            ),
            np.column_stack(
                [
                    ids.to_numpy()[doc_indices],
                    variants.to_numpy()[doc_indices],
                    positions,
                    positions + n_words,
                ]
            ),
        )
        first_indices, duplicate_spans = passages.settle()
        return (
            slots[run_starts][first_indices],
            passages.take(first_indices),
            _merge_spans(duplicate_spans),
        )

    def _suspect_windows(self, passages: _Passages) -> _Passages:
        """Return a bucket's candidate windows, skipping those with a unique hash since they cannot be duplicates."""
        data, _ = arrays.concat_bytes(passages.strings)
        offsets = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
        )
        ids, variants, starts, ends = passages.places.T
        windows_per_passage = ends - starts - self.window + 1
        passage_offsets = arrays.offsets(ends - starts)[:-1]
        word_indices = arrays.concat_ranges(passage_offsets, windows_per_passage)

        hashes = _span_hashes(
            data, offsets[word_indices], offsets[word_indices + self.window]
        )
        order = np.argsort(hashes)
        _, hash_counts = arrays.find_runs(arrays.flag_run_starts(hashes[order]))
        candidates = order[np.repeat(hash_counts > 1, hash_counts)]

        passage_indices = arrays.run_indices(windows_per_passage)[candidates]
        word_indices = word_indices[candidates]
        positions = (
            starts[passage_indices] + word_indices - passage_offsets[passage_indices]
        )
        return _Passages(
            pa.array(
                arrays.slice_bytes(
                    data, offsets[word_indices], offsets[word_indices + self.window]
                ),
                pa.binary(),
            ),
            np.column_stack(
                [
                    ids[passage_indices],
                    variants[passage_indices],
                    positions,
                    positions + self.window,
                ]
            ),
        )


def _unpack_passages(batch: pa.RecordBatch) -> _Passages:
    decompress = zstandard.ZstdDecompressor().decompress
    strings = [
        string
        for compressed in batch["strings"].to_pylist()
        for string in decompress(compressed).split(b"\n")
    ]
    return _Passages(
        pa.array(strings, pa.binary()),
        np.column_stack([batch[name].flatten() for name in _SPAN_COLUMNS]),
    )


def _span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each range of ``data`` from its length and four evenly spaced samples of up to 8 bytes."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    sizes = ends - starts
    max_offsets = np.maximum(sizes - 8, 0)
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    hashes = sizes.astype(np.uint64)
    for i in range(4):
        hashes = arrays.mix64(hashes) + (
            uint64_view[starts + max_offsets * i // 3] << excess_bits
        )
    return arrays.mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum over each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge consecutive ones in the same document if they overlap or are adjacent."""
    ids, variants, starts, ends = spans[np.lexsort(spans.T[::-1])].T
    is_run_start = arrays.flag_run_starts(ids, variants)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return np.column_stack(
        [
            ids[run_starts],
            variants[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        ]
    )


def _remove_spans(spans: pa.Array, texts: pa.Array) -> list:
    """Remove the given word spans from each text in a slice and return the ``_RESULT_SCHEMA`` columns."""
    words = arrays.split_words(texts.cast(pa.string()))
    n_words = arrays.lengths(words)
    doc_offsets = arrays.offsets(n_words)
    base_offsets = np.repeat(doc_offsets[:-1], arrays.lengths(spans))
    start_counts, end_counts = (
        np.bincount(base_offsets + endpoints.to_numpy(), minlength=doc_offsets[-1] + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = arrays.sum_runs(is_removed, n_words)
    kept_texts = pc.binary_join(
        arrays.as_lists(words.flatten().filter(~is_removed), n_words - n_removed), " "
    )

    doc_indices = arrays.run_indices(n_removed)
    removed_indices = np.flatnonzero(is_removed)
    run_starts, run_lengths = arrays.find_runs(
        arrays.flag_run_starts(
            doc_indices, removed_indices - np.arange(len(removed_indices))
        )
    )
    starts = removed_indices[run_starts] - doc_offsets[doc_indices[run_starts]]
    merged_spans = pa.StructArray.from_arrays(
        [starts, starts + run_lengths], ["start", "end"]
    )
    return [
        kept_texts,
        n_words,
        n_removed,
        arrays.as_lists(
            merged_spans, np.bincount(doc_indices[run_starts], minlength=len(texts))
        ),
    ]

"""Array routines that tasks apply to one bounded slice of rows at a time."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The amount of text that a task works on at once. Its working memory is a small multiple of this.
SLICE_BYTES = 4 * 2**20


class Words(NamedTuple):
    """The words of some texts, with each spelling held once so that work on it is done once."""

    distinct: pa.Array
    indices: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> "Words":
        """From one list of words per text."""
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths(lists))

    def counts(self) -> np.ndarray:
        """How often each distinct word occurs."""
        return np.bincount(self.indices, minlength=len(self.distinct))

    def spell(self, values: pa.Array) -> pa.Array:
        """For each text, its words' ``values`` run together, given one list of values per distinct word."""
        spelled = values.take(self.indices)
        return as_lists(spelled.flatten(), sum_runs(lengths(spelled), self.per_text))


def lengths(values: pa.Array) -> np.ndarray:
    """The number of elements in each list, or of bytes in each string; 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy()


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges with these starts and sizes, one after the other."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The total of each consecutive run of integers."""
    return np.diff(offsets(values)[offsets(sizes)])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ in any column from the row before. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs whose first rows are flagged."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def iter_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Divide rows into consecutive slices, none of which exceeds ``limit`` by more than its last row."""
    starts, _ = find_runs(flag_run_starts(offsets(sizes)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def as_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def interleave(from_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Undo a split into two arrays: take the next element of ``first`` where flagged, and else of ``second``."""
    rows = (
        np.where(from_first, np.cumsum(from_first), len(first) + np.cumsum(~from_first))
        - 1
    )
    return pa.concat_arrays([first, second]).take(rows)


def concat_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all strings, and the offsets at which they meet."""
    whole = pc.binary_join(
        as_lists(strings.cast(pa.binary()), np.array([len(strings)])), b""
    )
    return whole[0].as_py(), offsets(lengths(strings))


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Pieces of ``data``, which may overlap."""
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def split_words(texts: pa.Array) -> pa.Array:
    """For each text, the list of its runs of characters other than ASCII white space."""
    trimmed = pc.ascii_trim_whitespace(texts)
    has_words = lengths(trimmed) > 0
    split = pc.ascii_split_whitespace(trimmed.filter(has_words))
    per_text = np.zeros(len(texts), np.int64)
    per_text[has_words] = lengths(split)
    return as_lists(split.flatten(), per_text)


def split_terms(texts: pa.Array) -> Words:
    """The lower-cased runs of letters, marks and digits in each text."""
    # Outside ASCII, punctuation is rare enough for a regular expression. Within it, a byte table is far faster.
    data, bounds = concat_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    blanked = data.translate(
        bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256))
    )
    spaced = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(blanked)
    )
    return Words.of(split_words(spaced.cast(pa.string())))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, one to one. The constants are those of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)

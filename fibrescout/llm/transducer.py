"""A minimal acyclic finite-state transducer (FST) from words to id sequences, in flat, memory-mappable arrays.

Each arc consumes one byte and emits the remaining output prefix common to all words that use it, so ids are emitted
as early as possible. States with identical arcs are merged, so words share suffixes as well as prefixes (Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

import os
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fibrescout.llm import arrays

# Word terminator. This byte never occurs in valid UTF-8.
_END_OF_WORD = b"\xff"

_Arc = tuple[int, tuple[int, ...], int]


class Transducer(NamedTuple):
    """An FST with arcs sorted by state and input byte. The last state is the start state.

    Each state has a bitmap of its input bytes, stored as four 64-bit blocks in ``labels``. ``first_arcs`` holds the
    number of arcs before each block, so an arc is located with a popcount instead of a search.
    """

    labels: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    output_starts: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build a transducer from a lexicon. Words may be up to a few hundred bytes long."""
        state_ids: dict[tuple[_Arc, ...], int] = {(): 0}
        _register_state(
            sorted((word + _END_OF_WORD, tuple(ids)) for word, ids in lexicon.items()),
            0,
            0,
            state_ids,
        )
        arcs = [arc for state in state_ids for arc in state]
        source_states = arrays.run_indices(
            np.array([len(state) for state in state_ids])
        )
        input_bytes = np.array([byte for byte, _, _ in arcs], np.uint8)
        labels = np.zeros(4 * len(state_ids), np.uint64)
        np.bitwise_or.at(
            labels,
            4 * source_states + (input_bytes >> 6),
            np.uint64(1) << (input_bytes & 63),
        )
        return cls(
            labels,
            arrays.offsets(np.bitwise_count(labels))[:-1].astype(np.int32),
            np.array([target for _, _, target in arcs], np.int32),
            arrays.offsets([len(ids) for _, ids, _ in arcs]).astype(np.int32),
            np.array([token for _, ids, _ in arcs for token in ids], np.int32),
        )

    @classmethod
    def memory_map(cls, path: str) -> "Transducer":
        """Memory-map a local file in the ``to_bytes`` format. All processes on a machine share one copy."""
        content = np.asarray(np.memmap(path, mode="r"))
        header_size = 8 * len(cls._fields)
        labels, *others = np.split(
            content[header_size:], np.cumsum(content[:header_size].view("<i8"))[:-1]
        )
        return cls(labels.view("<u8"), *(array.view("<i4") for array in others))

    def to_bytes(self) -> bytes:
        """Serialize as a header of array sizes in bytes, followed by the arrays."""
        return b"".join(
            array.tobytes()
            for array in (np.array([array.nbytes for array in self], "<i8"), *self)
        )

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return len(self.labels) // 4

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words found in the lexicon, and their ids. Lookup is vectorized, one byte per step."""
        data, offsets = arrays.concat_bytes(
            pc.binary_join_element_wise(words, _END_OF_WORD, b"")
        )
        symbols = np.frombuffer(data, np.uint8)
        arc_ids = np.zeros(len(symbols), np.int32)
        in_lexicon = np.zeros(len(words), bool)
        word_idx = np.arange(len(words))
        position = offsets[:-1]
        state = np.full(len(words), self.n_states - 1)
        while len(word_idx):
            byte = symbols[position]
            block = 4 * state + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            bitmap = self.labels[block]
            arc_ids[position] = arcs = self.first_arcs[block] + np.bitwise_count(
                bitmap & (bit - 1)
            )
            has_arc = bitmap & bit != 0
            at_end = byte == _END_OF_WORD[0]
            in_lexicon[word_idx[has_arc & at_end]] = True
            active = has_arc & ~at_end
            word_idx = word_idx[active]
            position = position[active] + 1
            state = self.targets[arcs[active]]

        lengths = np.diff(offsets)
        path = arc_ids[np.repeat(in_lexicon, lengths)]
        output_lengths = self.output_starts[path + 1] - self.output_starts[path]
        ids = self.outputs[
            arrays.concat_ranges(self.output_starts[path], output_lengths)
        ]
        return in_lexicon, arrays.as_lists(
            ids, arrays.sum_runs(output_lengths, lengths[in_lexicon])
        )


def _register_state(
    entries: list[tuple[bytes, tuple[int, ...]]],
    depth: int,
    n_emitted: int,
    state_ids: dict,
) -> int:
    """Register the state for sorted entries sharing ``depth`` bytes and ``n_emitted`` output ids; return its id."""
    arcs = []
    for byte, group in groupby(entries, lambda entry: entry[0][depth]):
        arc_entries = list(group)
        prefix = os.path.commonprefix([ids for _, ids in arc_entries])
        target = (
            0
            if byte == _END_OF_WORD[0]
            else _register_state(arc_entries, depth + 1, len(prefix), state_ids)
        )
        arcs.append((byte, prefix[n_emitted:], target))
    return state_ids.setdefault(tuple(arcs), len(state_ids))

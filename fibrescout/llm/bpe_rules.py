"""The rules of a byte-level BPE tokenizer: splitting text into words, merging a word's bytes, and spelling ids."""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fibrescout.llm import arrays, tokenizing

# Byte-level vocabularies map these bytes to their own code points, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
_SPECIAL = b"\xfe"

# Code points below the combining marks need no composition, and all Unicode versions agree on which are
# letters and digits.
_NON_LATIN_PATTERN = r"[^\x00-\x{24F}]"
_WORD_OR_SPACE = regex.compile(f"{tokenizing.WORD_PATTERN}| ")

# Words up to this many bytes use the vectorized merge, which takes time quadratic in word length.
_SHORT_WORD = 48


class BpeRules:
    """BPE rules parsed from a tokenizer's JSON definition.

    A word is a pre-tokenized byte sequence; merges never cross word boundaries.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        check_supported(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        tokenizer = tokenizing.load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_level = tokenizing.is_word_level(config)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_ids = {
            _SPECIAL + token.encode(): token_id
            for token, token_id in special_tokens.items()
        }

        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids, self._last_ids = (
            [vocabulary[char + end] for char in alphabet] for end in ("", suffix)
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged_ids = np.array([vocabulary[left + right] for left, right in pairs])
        self._pairs, self._pair_ranks = pd.Index(list(self._ranks)), np.array(
            [*self._ranks.values(), len(pairs)]
        )

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def words(self, texts: pa.Array) -> tuple[arrays.Words, arrays.Words]:
        """Pre-tokenize texts, returning their independently splittable chunks and the words of each distinct chunk."""
        texts = texts.cast(pa.string())
        if not self._word_level:
            chunks = arrays.Words.of(
                arrays.as_lists(texts, np.ones(len(texts), np.int64))
            )
            return chunks, arrays.Words.of(self._split_any(chunks.distinct))
        chunks = arrays.Words.of(arrays.split_words(texts))
        is_latin = ~pc.match_substring_regex(
            chunks.distinct, _NON_LATIN_PATTERN
        ).to_numpy(zero_copy_only=False)
        for special_token in self._special_ids:
            is_latin &= ~pc.match_substring(
                chunks.distinct, special_token[1:]
            ).to_numpy(zero_copy_only=False)
        latin = chunks.distinct.filter(is_latin)
        fallback = chunks.distinct.filter(~is_latin)
        return chunks, arrays.Words.of(
            arrays.interleave(is_latin, _split_latin(latin), self._split_any(fallback))
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word by merging its lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        is_special = pc.starts_with(words, _SPECIAL).to_numpy(zero_copy_only=False)
        is_short = (arrays.lengths(words) <= _SHORT_WORD) & ~is_special
        fallback_ids = pa.array(
            map(self._merge_one, words.filter(~is_short).to_pylist()),
            pa.list_(pa.int32()),
        )
        return arrays.interleave(
            is_short, self._merge_many(words.filter(is_short)), fallback_ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Null and unknown ids are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        sizes = arrays.lengths(id_lists)
        if tokens.null_count:
            tokens, sizes = tokens.drop_null(), arrays.sum_runs(
                tokens.is_valid().to_numpy(zero_copy_only=False), sizes
            )
        if not self._decodes_bytes:
            return pc.binary_join(arrays.as_lists(tokens, sizes), b" ").cast(
                pa.string()
            )
        joined = pc.binary_join(arrays.as_lists(tokens, sizes), b"").to_pylist()
        return pa.array(
            [text_bytes.decode(errors="replace") for text_bytes in joined], pa.string()
        )

    def _merge_many(self, words: pa.Array) -> pa.Array:
        """Apply vectorized BPE merges to a matrix with one row per word, starting with the longest words.

        Each merge shortens every row by one token, and shorter words are added once the width matches their length.
        """
        data, offsets = arrays.concat_bytes(words)
        byte_values = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        symbols = np.take(self._inner_ids, byte_values)
        symbols[offsets[1:] - 1] = np.take(self._last_ids, byte_values[offsets[1:] - 1])

        max_len = sizes.max(initial=1)
        word_idx = np.empty(0, int)
        ids = np.empty((0, max_len), int)
        ranks = np.empty((0, max_len - 1), int)
        for width, new_word_idx in [
            (width, np.flatnonzero(sizes == width)) for width in range(max_len, 0, -1)
        ]:
            new_ids = symbols[offsets[new_word_idx, None] + np.arange(width)]
            word_idx = np.concatenate([word_idx, new_word_idx])
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._ranks_of(new_ids[:, :-1], new_ids[:, 1:])])
            min_ranks = ranks.min(axis=1, initial=len(self._merged_ids))
            done = min_ranks == len(self._merged_ids)
            (
                symbols[offsets[word_idx[done], None] + np.arange(width)],
                sizes[word_idx[done]],
            ) = (ids[done], width)
            if width > 1:
                word_idx = word_idx[~done]
                ids, ranks = self._merge_lowest(ids[~done], ranks[~done])
        return arrays.as_lists(
            symbols[arrays.concat_ranges(offsets[:-1], sizes)].astype(np.int32), sizes
        )

    def _merge_lowest(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and recompute the ranks of the adjacent pairs."""
        (n_rows, n_pairs), pos = ranks.shape, ranks.argmin(axis=1)
        rows = np.arange(n_rows)
        ids[rows, pos + 1] = self._merged_ids[ranks[rows, pos]]
        keep_mask = np.arange(n_pairs + 1) != pos[:, None]
        ids = ids[keep_mask].reshape(n_rows, n_pairs)
        ranks = ranks[keep_mask[:, :-1]].reshape(n_rows, n_pairs - 1)
        for left in (pos - 1, pos):
            in_bounds = (left >= 0) & (left < n_pairs - 1)
            valid_rows = rows[in_bounds]
            left = left[in_bounds]
            ranks[valid_rows, left] = self._ranks_of(
                ids[valid_rows, left], ids[valid_rows, left + 1]
            )
        return ids, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair. Pairs with no merge rule get the number of merges as a sentinel."""
        return self._pair_ranks[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)

    def _merge_one(self, word: bytes) -> list[int]:
        if word in self._special_ids:
            return [self._special_ids[word]]
        get_rank, size = self._ranks.get, len(word)
        # A linked list and a heap keep very long words at O(n log n). The sentinel -1 marks both ends and merged slots.
        ids = [
            *map(self._inner_ids.__getitem__, word[:-1]),
            self._last_ids[word[-1]],
            -1,
        ]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            rank << 32 | i
            for i in range(size - 1)
            if (rank := get_rank(ids[i] << 32 | ids[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), 2**32)
            right = next_pos[pos]
            if get_rank(ids[pos] << 32 | ids[right]) != rank:
                continue
            ids[pos], ids[right] = self._merged_ids.item(rank), -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(ids[left] << 32 | ids[right])) is not None:
                    heappush(heap, rank << 32 | left)
        return [token for token in ids if token >= 0]

    def _split_any(self, chunks: pa.Array) -> pa.Array:
        """Split with the tokenizer's own normalizer and pattern, whose Unicode tables may differ from Python's."""

        def pre_tokenize(chunk: str) -> list[bytes]:
            words = []
            for i, part in enumerate(self._around_specials.split(chunk)):
                if i % 2:
                    words.append(_SPECIAL + part.encode())
                elif part:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer is not None
                        else part
                    )
                    words += [
                        _token_to_bytes(word)
                        for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            return words

        return pa.array(map(pre_tokenize, chunks.to_pylist()), pa.list_(pa.binary()))


def _split_latin(chunks: pa.Array) -> pa.Array:
    """Pre-tokenize Latin chunks for a word-level tokenizer in one regex pass, using a space to terminate each chunk."""
    joined, _ = arrays.concat_bytes(pc.binary_join_element_wise(chunks, "", " "))
    matches = pa.array(_WORD_OR_SPACE.findall(joined.decode().lower()), pa.binary())
    is_delimiter = pc.equal(matches, b" ").to_numpy(zero_copy_only=False)
    return arrays.as_lists(
        matches.filter(~is_delimiter),
        np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1,
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def check_supported(config: dict) -> None:
    """Raise ``ValueError`` if this implementation cannot reproduce the tokenizer's token ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
        and tokenizing.has_plain_added_tokens(config)
    ):
        raise ValueError(
            "Only byte-level BPE with plain merges and plain special tokens is supported"
        )

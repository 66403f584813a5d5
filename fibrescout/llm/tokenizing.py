"""Load JSON tokenizer definitions and encode text with the Hugging Face ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fibrescout.llm import arrays

# Normalizer and pre-tokenizer settings of word-level tokenizers, which lowercase text and discard whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PUNCTUATION = ".,;:!?"

# Per-process memory budget for the cache of encoded words.
_CACHE_BYTES = 48 * 2**20


def read_definition(tokenizer_file: str) -> str:
    """Read a tokenizer file on the driver. Relative paths are resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_text(
        encoding="utf-8"
    )


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether all added tokens are matched verbatim at any position and contain no whitespace."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return all(
        token["content"].split() == [token["content"]]
        and not any(token[option] for option in options)
        for token in config["added_tokens"]
    )


def is_word_level(config: dict) -> bool:
    """Return whether encoding whitespace-separated words independently gives the same ids as encoding the full text."""
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and has_plain_added_tokens(config)
        and all(
            token["content"].strip(ascii_letters + _PUNCTUATION)
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class LibraryEncoder:
    """Encodes texts with the ``tokenizers`` library, caching token ids per word for word-level tokenizers."""

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES):
        self._tokenizer = load_tokenizer(definition)
        self._by_word = is_word_level(json.loads(definition))
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._ids = self._ask(self._words)
        self._hits = np.empty(0)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return self._ask(texts)
        raw_words = arrays.Words.of(arrays.split_words(texts.cast(pa.string())))
        normalized_words = arrays.Words.of(
            arrays.split_words(_normalize_words(raw_words.distinct))
        )
        return raw_words.spell(
            normalized_words.spell(self._recall(normalized_words.distinct))
        )

    def _ask(self, texts: pa.Array) -> pa.Array:
        # Encode lazily in small batches to limit memory use, since the library's Encoding objects are large.
        encoded_batches = (
            self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            for batch_slice in arrays.iter_slices(arrays.lengths(texts), 2**13)
        )
        return pa.array(
            (encoding.ids for batch in encoded_batches for encoding in batch),
            pa.list_(pa.uint32()),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words via the cache, evicting the least frequently used half when full."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )

        cached_words = pa.concat_arrays([self._words, cache_misses])
        ids = pa.concat_arrays([self._ids, self._ask(cache_misses)])
        hits = np.append(self._hits, np.zeros(len(cache_misses)))
        hits[cache_indices] += 1
        if cached_words.nbytes + ids.nbytes + hits.nbytes <= self._memo_bytes:
            self._words, self._ids, self._hits = cached_words, ids, hits
        else:
            keep_indices = np.argsort(hits, kind="stable")[(len(hits) + 1) // 2 :]
            self._words, self._ids, self._hits = (
                cached_words.take(keep_indices),
                ids.take(keep_indices),
                hits[keep_indices],
            )
        return ids.take(cache_indices)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Convert ``Word,`` to ``word ,``, which word-level tokenizers encode identically. Only affects ASCII words."""
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.ascii_ltrim(words, ascii_letters)
    normalized = pc.binary_join_element_wise(pc.ascii_lower(letters), punctuation, " ")
    return pc.if_else(pc.ascii_is_alpha(letters), normalized, words)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> LibraryEncoder:
    """Return the cached encoder shared by all tasks in this process."""
    return LibraryEncoder(definition)

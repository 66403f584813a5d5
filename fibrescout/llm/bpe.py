"""BPE encoding and decoding, with a precomputed lexicon for encoding the corpus's frequent words.

Spark counts words across all documents, and the most frequent are compiled with their token ids into a minimal
transducer. Each executor fetches that file once and memory-maps it. Words missing from the lexicon fall back to
the tokenizer's merge rules, so token ids are exact regardless of its contents. Encoding requires no shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.llm.bpe_rules import BpeRules, check_supported
from fibrescout.llm.tokenizing import read_definition
from fibrescout.llm.transducer import Transducer
from fibrescout.llm.vocabulary import select_top_words

# Longer words are rare, so they are merged on demand like any other lexicon miss.
_MAX_LEXICON_WORD_BYTES = 48


@dataclass(frozen=True)
class BpeCodec:
    """A tokenizer and its lexicon file, reusable on any documents for the lifetime of the Spark application."""

    definition: Broadcast
    lexicon_file: str

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

        The result depends only on the text, which is never truncated. Null and empty texts produce no tokens.
        Duplicate rows and rows with a null id are encoded normally. Other columns pass through unless overwritten
        by an output column, and empty input produces an empty result.
        """

        def encode_slice(texts: pa.Array) -> list:
            token_ids = self.encode_texts(texts)
            return [token_ids, arrays.lengths(token_ids)]

        return frames.add_columns(
            docs,
            encode_slice,
            "token_ids array<int>, n_tokens long",
            frames.sanitize_text(),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded_text``, treating null lists as empty and skipping null or unknown ids."""
        return frames.add_columns(
            df, lambda ids: [self.decode_ids(ids)], "decoded_text string", "token_ids"
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode one slice of texts to token ids. Intended for use within a Spark task."""
        rules = _load_rules(self.definition.value)
        chunks, words = rules.words(texts)
        in_lexicon, lexicon_ids = _load_lexicon(
            SparkFiles.get(self.lexicon_file)
        ).translate(words.distinct)
        fallback_ids = rules.merge(words.distinct.filter(~in_lexicon))
        return chunks.spell(
            words.spell(arrays.interleave(in_lexicon, lexicon_ids, fallback_ids))
        )

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode one slice of token id lists to text. Intended for use within a Spark task."""
        return _load_rules(self.definition.value).decode(id_lists)


def compile_codec(
    docs: DataFrame, tokenizer_file: str, *, lexicon_words: int = 250_000
) -> BpeCodec:
    """Build a codec from the ``lexicon_words`` most frequent words that occur more than once in ``docs``.

    The limit caps the size of the lexicon collected to the driver and distributed to executors.
    It does not affect the token ids.
    """
    spark = docs.sparkSession
    raw_json = read_definition(tokenizer_file)
    check_supported(json.loads(raw_json))
    definition = spark.sparkContext.broadcast(raw_json)
    counts_df = frames.map_slices(
        docs.select(frames.sanitize_text()),
        partial(_count_words, definition),
        "word binary, n long",
    )
    top_words_df = select_top_words(
        counts_df.filter(F.length("word") <= _MAX_LEXICON_WORD_BYTES), lexicon_words
    )
    compiled = frames.map_partitions(
        top_words_df.coalesce(1),
        partial(_compile_lexicon, definition),
        "content binary",
    ).first()

    path = frames.distribute_file(
        spark,
        compiled.content if compiled else Transducer.compile({}).to_bytes(),
        ".lexicon",
    )
    spark.sparkContext.addFile(path)
    return BpeCodec(definition, path.rpartition("/")[2])


def _count_words(definition: Broadcast, texts: pa.Array) -> list:
    chunks, words = _load_rules(definition.value).words(texts)
    counts = np.bincount(
        words.indices, np.repeat(chunks.counts(), words.per_text), len(words.distinct)
    )
    return [words.distinct, counts.astype(np.int64)]


def _compile_lexicon(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    lexicon = {}
    for words in (batch["word"].cast(pa.binary()) for batch in batches):
        lexicon.update(
            zip(
                words.to_pylist(),
                _load_rules(definition.value).merge(words).to_pylist(),
            )
        )
    yield [[Transducer.compile(lexicon).to_bytes()]]


@lru_cache(maxsize=2)
def _load_rules(definition: str) -> BpeRules:
    return BpeRules(definition)


@lru_cache(maxsize=2)
def _load_lexicon(path: str) -> Transducer:
    return Transducer.memory_map(path)

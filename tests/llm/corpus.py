"""Helpers for building small synthetic test corpora."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession

# Edge cases every operator must handle: nulls, blanks, duplicate rows, an id with two texts and extreme ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9006, "first text under this id"),
    (9006, "second text under this id"),
    (None, "a row without an id"),
    (None, "another row without an id"),
    (None, None),
    (-(2**63), "  Ünï code 日本語 🙂 \x00 é "),
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 2000) -> str:
    """Generate synthetic words of varying length with a skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    syllables = "ka ri to men su lé ban o prez du".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        n_partitions
    )

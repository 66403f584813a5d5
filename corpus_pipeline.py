"""Preprocess raw documents into a tokenized training mixture.

Each stage reads the previous stage's output and is materialized to shared storage before the next one starts.
All stages except the last preserve the input schema. Null and empty texts are treated as non-toxic and as
duplicates of each other, so one is retained, with no tokens. Deduplication keeps one row per group; a row with a
null id is kept only if none of its duplicates has an id. Long texts are not truncated, extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrescout.llm.bpe import compile_codec
from fibrescout.llm.exact_dedup import mark_exact_duplicates
from fibrescout.llm.frames import materialize
from fibrescout.llm.mixing import mix_sources
from fibrescout.llm.queries import (
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    read_table,
    toxicity_model,
)
from fibrescout.llm.simhash import mark_near_duplicates
from fibrescout.session import build_session
from fibrescout.storage import drop_scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, using a model built from the labelled examples in ``sf_dir``."""
    model = toxicity_model(spark, sf_dir)
    return _apply_row_filter(
        docs, lambda df: model.score(df).filter(F.col("toxicity") < TOXICITY_THRESHOLD)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first of each group."""
    return _apply_row_filter(docs, lambda df: mark_exact_duplicates(df).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance of at most 2)."""
    return _apply_row_filter(
        docs,
        lambda df: mark_near_duplicates(df, shingle_words=3, max_distance=2).filter(
            "kept"
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return _apply_row_filter(docs, mix_sources)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names."""
    return compile_codec(docs, TOKENIZER_FILE).encode(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("temperature_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(docs)
        docs = result
    return docs


def _apply_row_filter(
    docs: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``row_filter``, preserving the schema. Extra columns are temporarily renamed to avoid collisions."""
    input_columns = ("doc_id", "text", "source")
    aliases = [
        name if name.lower() in input_columns else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return row_filter(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into the token ids of a training mixture."
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the result, as Parquet",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

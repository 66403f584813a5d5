"""Queries that run the corpus operators on a directory of tables, returning digests in place of large outputs."""

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.llm.bpe import BpeCodec, compile_codec
from fibrescout.llm.cross_entropy import cross_entropy_difference
from fibrescout.llm.exact_dedup import mark_exact_duplicates, normalised_text
from fibrescout.llm.hamming_search import nearest_codes, with_sign_codes
from fibrescout.llm.mixing import mix_sources
from fibrescout.llm.simhash import mark_near_duplicates
from fibrescout.llm.site_templates import extract_main_text
from fibrescout.llm.substring_dedup import remove_repeated_passages
from fibrescout.llm.token_files import read_token_files, write_token_files
from fibrescout.llm.toxicity import ToxicityModel, fit_toxicity
from fibrescout.storage import create_scratch_folder

# Resolved relative to the directory in the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "word_bpe_49k.json"

# Documents with a probability at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the named Parquet table from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and labels tables, excluding held-out labels."""
    return fit_toxicity(
        _texts(spark, tables),
        read_table(spark, tables, "labels").filter(~is_held_out()),
    )


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen 20-word windows and return per-document word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(_texts(spark, tables), window=20)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def packed_token_files(
    spark: SparkSession, tables: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Write the corpus as token files, then read back each document's stream offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(_texts(spark, tables), output_dir, tokenizer_file, end_id=2)
    return read_token_files(spark, output_dir, with_ids=False)


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one to keep in each group."""
    marked_df = mark_exact_duplicates(
        _texts(spark, tables).withColumn("text_sha256", F.sha2(normalised_text(), 256))
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def cross_entropy_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document by cross-entropy difference between documents labelled high quality and the full corpus."""
    high_quality_df = read_table(spark, tables, "labels").filter(
        (F.col("quality") == 1) & ~is_held_out()
    )
    return cross_entropy_difference(_texts(spark, tables), high_quality_df).drop("text")


def hamming_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 20."""
    codes_df = with_sign_codes(read_table(spark, tables, "embeddings"))
    return nearest_codes(codes_df.filter("vec_id % 20 = 0"), codes_df, k=10)


def temperature_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Sample a corpus-sized mixture with more uniform source weights, with one row per sampled document and epoch."""
    mixed_df = mix_sources(read_table(spark, tables, "documents"))
    return mixed_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and labelled examples that explain it."""
    return (
        toxicity_model(spark, tables)
        .score(_texts(spark, tables))
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            F.col("toxicity").alias("score"),
            (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "toxic_terms",
            "evidence",
        )
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's template."""
    extracted_df = extract_main_text(read_table(spark, tables, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def simhash_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Compute SimHash fingerprints over 3-word shingles and cluster documents linked within Hamming distance 2."""
    marked_df = mark_near_duplicates(
        _texts(spark, tables), shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return marked_df.select("doc_id", fingerprint_hex, "component_id", "kept")


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = _texts(spark, tables)
    compute_digests = partial(_round_trip_digests, compile_codec(docs, tokenizer_file))
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return frames.add_columns(
        docs, compute_digests, schema, frames.sanitize_text()
    ).drop("text")


def _texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text")


def _round_trip_digests(codec: BpeCodec, texts: pa.Array) -> list:
    ids = codec.encode_texts(texts)
    n_tokens = arrays.lengths(ids)
    id_bytes = ids.flatten().to_numpy().astype("<u4").tobytes()
    return [
        n_tokens,
        _digests(id_bytes, 4 * arrays.offsets(n_tokens)),
        _digests(*arrays.concat_bytes(codec.decode_ids(ids))),
    ]


def _digests(data: bytes, offsets) -> list[str]:
    return [
        hashlib.sha256(chunk).hexdigest()
        for chunk in arrays.slice_bytes(data, offsets[:-1], offsets[1:])
    ]

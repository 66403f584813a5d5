"""Near-duplicate detection with 64-bit SimHash fingerprints.

Texts are hashed within their input partitions, and only fingerprints are shuffled for clustering. Fingerprints are
deduplicated before the pair search, so a group of identical documents costs no more to search than a single one.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.llm.frames import (
    KEY,
    add_columns,
    join_dedup_decisions,
    key_to_doc_id,
    select_with_key,
    materialize,
    sanitize_text,
)
from fibrescout.llm.pigeonhole import BITS, find_near_pairs
from fibrescout.operators.graph import EDGES_PER_TASK, connected_components, relabel
from fibrescout.operators.joins import skew_join
from fibrescout.storage import drop_scratch_tables

_SEED = 42

# Largest batch that cannot overflow the uint16 per-bit counters.
_HASH_BATCH_SIZE = 2**16 - 1


def with_fingerprints(docs: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column, where each bit is set if it is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text
    shorter than ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return add_columns(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        sanitize_text(),
    )


def mark_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by fingerprints within ``max_distance`` bits.

    Adds ``fingerprint``, ``component_id`` (the cluster's smallest id) and ``kept``, which is true for exactly one
    row per cluster, even if that row is duplicated. Null and empty texts have fingerprint 0 and are matched like
    any other; long texts are not truncated. A row with a null id is kept only if every id in its cluster is null.
    Other columns pass through unless they collide with an output column. Empty input returns an empty DataFrame.
    """
    keyed_df = select_with_key(
        with_fingerprints(docs, shingle_words=shingle_words), "fingerprint"
    )
    fingerprints_df = materialize(
        keyed_df.groupBy(*KEY, "fingerprint").agg(F.count("*").alias("copies")),
        "simhash",
    )
    decisions_df = materialize(
        cluster_fingerprints(fingerprints_df, max_distance), "near-duplicates"
    )
    drop_scratch_tables(fingerprints_df)
    return join_dedup_decisions(docs, decisions_df)


def cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` and ``kept`` to a materialized DataFrame with one ``fingerprint`` per document ``KEY``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY)).alias("first")
        ),
        "simhash",
    )
    edges_df = materialize(find_near_pairs(distinct_df, max_distance), "simhash")
    # Larger partitions let connected components resolve more of the graph in each iteration.
    labels_df = connected_components(
        edges_df.coalesce(edges_df.count() // EDGES_PER_TASK + 1)
    )
    drop_scratch_tables(edges_df)

    components_df = relabel(
        distinct_df.withColumn("component", F.col("fingerprint")),
        "component",
        labels_df,
    )
    canonical_df = components_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_lookup_df = skew_join(components_df, canonical_df, ["component"]).select(
        "fingerprint", "keeper"
    )
    return skew_join(fingerprints_df, canonical_lookup_df, ["fingerprint"]).select(
        *fingerprints_df.columns,
        key_to_doc_id("keeper.id").alias("component_id"),
        (F.struct(*KEY) == F.col("keeper")).alias("kept"),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list:
    fingerprints = (
        _compute_simhash(text.lower().split(), shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [np.frombuffer(b"".join(fingerprints), np.int64)]


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()

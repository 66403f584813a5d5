"""Exact deduplication using deterministic block ids.

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id. A document then
becomes a short sequence of ids, and adjacent pairs are assigned ids in the same way, level by level, until one id
remains. Ids come from comparing whole blocks, so different texts never collide. The text is shuffled once, and
each subsequent level shuffles half as many ids as the previous one.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.llm import arrays
from fibrescout.llm.frames import (
    KEY,
    join_dedup_decisions,
    key_to_doc_id,
    select_with_key,
    map_slices,
    materialize,
    sanitize_text,
)
from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join

# Blocks are sorted within hash buckets. The bucket count is fixed so that block ids do not depend on cluster settings.
_NUM_BUCKETS = 2**20
_BLOCK_ID_BYTES = 8
_MAX_LEVELS = 64

_LEADER_COLUMNS = ("leader_id", "leader_variant", "leader_position")
_BLOCK_SCHEMA = (
    "id long, variant long, position long, copies long, "
    "leader_id long, leader_variant long, leader_position long, block binary"
)


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space, without trimming."""
    return F.regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_exact_duplicates(docs: DataFrame, *, block_bytes: int = 1024) -> DataFrame:
    """Annotate each row with its duplicate group: the rows that have the same ``normalised_text``.

    ``identity`` identifies the group within this run, ``group_size`` is its row count, and ``keep_id`` is its
    smallest id. ``kept`` is true for exactly one row per group, even if that row is duplicated. Null and empty texts
    form one group; a row with a null id is kept only if all ids in its group are null. Longer texts take more levels
    and are compared in full. Other columns pass through unless they share an output column's name. Empty input
    gives empty output.
    """
    content_ids = assign_content_ids(docs, block_bytes=block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.min(F.struct(*KEY)).alias("first"), F.sum("copies").alias("group_size")
    )
    decisions = skew_join(content_ids, groups, ["identity"]).select(
        *KEY,
        "copies",
        "identity",
        key_to_doc_id("first.id").alias("keep_id"),
        "group_size",
        (F.struct(*KEY) == F.col("first")).alias("kept"),
    )
    return join_dedup_decisions(docs, materialize(decisions, "exact-duplicates"))


def assign_content_ids(docs: DataFrame, *, block_bytes: int = 1024) -> DataFrame:
    """Return each document ``KEY`` with its row count (``copies``) and a collision-free content id (``identity``)."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    pending = select_with_key(
        docs,
        F.lit(1).cast("long").alias("copies"),
        normalised_text().cast("binary").alias("data"),
    )
    packed_ids = F.expr(
        f"unhex(array_join(transform(names, name -> lpad(hex(name), {2 * _BLOCK_ID_BYTES}, '0')), ''))"
    )
    finished = []
    for level in count():
        block_ids = materialize(
            _assign_block_ids(pending, 2 * _BLOCK_ID_BYTES if level else block_bytes),
            "block-names",
        )
        # Block ids are only unique within a level, so include the level in the content id.
        content_id = (F.col("names")[0] * _MAX_LEVELS + level).alias("identity")
        finished.append(
            block_ids.filter("size(names) = 1").select(*KEY, "copies", content_id)
        )
        pending = block_ids.filter("size(names) > 1").select(
            *KEY, "copies", packed_ids.alias("data")
        )
        if pending.isEmpty():
            return union_by_name(finished)


def _assign_block_ids(df: DataFrame, block_bytes: int) -> DataFrame:
    """Replace each document's ``data`` with its sequence of block ids (``names``).

    Among identical blocks in a slice, only the first (the leader) has its bytes shuffled for the sort. The rest
    are spread across all buckets and then inherit their leader's id. This limits skew: even a block that makes up
    a third of the corpus reaches its bucket only once per slice.
    """
    blocks = map_slices(df, partial(_split_into_blocks, block_bytes), _BLOCK_SCHEMA)
    is_leader = F.col("block").isNotNull()
    bucket = F.pmod(
        F.when(is_leader, F.xxhash64("block")).otherwise(F.xxhash64(*KEY, "position")),
        F.lit(_NUM_BUCKETS),
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy(F.asc_nulls_last("block")))
        .cast("long")
    )
    return (
        blocks.withColumn("bucket", bucket)
        .withColumn("name", F.when(is_leader, rank * _NUM_BUCKETS + F.col("bucket")))
        .withColumn("name", F.max("name").over(Window.partitionBy(*_LEADER_COLUMNS)))
        .groupBy(*KEY)
        .agg(
            F.sum(F.when(F.col("position") == 0, F.col("copies"))).alias("copies"),
            F.sort_array(F.collect_set(F.struct("position", "name")))["name"].alias(
                "names"
            ),
        )
    )


def _split_into_blocks(
    block_bytes: int,
    ids: pa.Array,
    variants: pa.Array,
    copies: pa.Array,
    data: pa.Array,
) -> list:
    """Split documents into one row per block. The last block may be short, and an empty document gets one empty block."""
    ids, variants, copies, data = _deduplicate_slice(ids, variants, copies, data)
    content, offsets = arrays.concat_bytes(data)
    blocks_per_doc = np.maximum(1, -(-np.diff(offsets) // block_bytes))
    doc_index = arrays.run_indices(blocks_per_doc)
    position = arrays.concat_ranges(0, blocks_per_doc)
    starts = offsets[doc_index] + position * block_bytes
    blocks = arrays.slice_bytes(
        content, starts, np.minimum(starts + block_bytes, offsets[doc_index + 1])
    )

    first_row_by_block: dict[bytes, int] = {}
    leaders = [
        first_row_by_block.setdefault(block, row) for row, block in enumerate(blocks)
    ]
    key_columns = [ids.take(doc_index), variants.take(doc_index), pa.array(position)]
    payloads = [
        block if leaders[row] == row else None for row, block in enumerate(blocks)
    ]
    return [
        *key_columns,
        copies.take(doc_index),
        *(column.take(leaders) for column in key_columns),
        payloads,
    ]


def _deduplicate_slice(
    ids: pa.Array, variants: pa.Array, copies: pa.Array, data: pa.Array
) -> list[pa.Array]:
    """Deduplicate a slice by document key, summing ``copies`` across duplicate rows."""
    table = pa.table(
        [ids, variants, copies, np.arange(len(ids))], [*KEY, "copies", "row"]
    )
    grouped = table.group_by(KEY, use_threads=False).aggregate(
        [("copies", "sum"), ("row", "min")]
    )
    ids, variants, copies, first_rows = (
        grouped[name].combine_chunks() for name in (*KEY, "copies_sum", "row_min")
    )
    return [ids, variants, copies, data.take(first_rows)]

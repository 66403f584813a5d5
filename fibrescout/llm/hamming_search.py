"""Exact nearest neighbours of binary codes, by incremental multi-index hashing.

Codes are cut into m segments and filed under each (Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012). Pass r looks up the keys exactly r bits from each segment of a query. A code not met
by then differs by more than r bits in every segment, so all codes within m (r + 1) - 1 bits have been verified.
A query retires as soon as its k-th distance is that small.

Each pass is an equi-join and a top-k, and is written to shared storage. Equal codes are searched for once, and
filed under only as many ids as a result can hold.
"""

import math
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.operators.grouping import union_by_name, top_per_group
from fibrescout.operators.joins import skew_join
from fibrescout.storage import drop_scratch_tables

_WORD_BITS = 64

# Segments are as long as leaves about this many codes under a key, since a probe costs more than a comparison.
_CODES_PER_KEY = 8


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int

    def of(self, words: list[Column]) -> Column:
        return F.shiftrightunsigned(words[self.word], self.shift).bitwiseAND(
            2**self.width - 1
        )


def with_sign_codes(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Add a ``code`` of 64-bit words with one bit per coordinate, set where it is above 0.

    Null and NaN coordinates give 0. A null or empty vector gives an empty code, which takes no part in a search.
    """
    return frames.add_columns(
        rows,
        _compute_sign_codes,
        "code array<long>",
        F.col(vector).cast("array<double>"),
    )


def nearest_codes(
    queries: DataFrame, items: DataFrame, k: int, *, id_column: str = "vec_id"
) -> DataFrame:
    """The ``k`` items nearest to each query in Hamming distance, ties going to the smaller id.

    Both tables have an integer id and a ``code``, a list of 64-bit words; a shorter code is filled with zeros, as
    is a null word. Returns ``query_id``, ``rank`` from 1, ``neighbour_id`` and ``distance``. A query that is also
    an item is at distance 0 from itself. Rows with a null id or a null or empty code take no part, repeated rows
    count once, and an id with two codes counts twice. Other columns are ignored. Fewer than ``k`` items give
    shorter lists, and none give no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = frames.materialize(
        _select_valid_codes(queries, id_column), "hamming-queries"
    )
    items = top_per_group(
        _select_valid_codes(items, id_column), ["code"], ["id"], k, "copy"
    ).drop("copy")
    items = frames.materialize(items, "hamming-items")
    n_items, item_words = items.agg(F.count("*"), F.max(F.size("code"))).first()
    n_words = max(item_words or 1, queries.agg(F.max(F.size("code"))).first()[0] or 1)
    segments = _plan_segments(n_words, n_items)
    k = min(k, n_items)

    # A query starts with k placeholders that are further away than any code, and that real items push out.
    too_far = F.lit(n_words * _WORD_BITS + 1)
    best = queries.select(F.col("code").alias("query")).distinct()
    best = best.withColumns(
        {"distance": too_far, "bound": too_far, "id": F.lit(None).cast("long")}
    )
    best = best.withColumn(
        "rank", F.explode(F.slice(F.sequence(F.lit(1), F.lit(k)), 1, k))
    )
    finished = []
    for radius in count():
        found = _find_verified_candidates(
            best.filter("rank = 1").select("query", "bound"), items, segments, radius
        )
        ranked = top_per_group(
            union_by_name([best.select(*found.columns), found]),
            ["query"],
            ["distance", "id"],
            k,
            "rank",
        )
        best = frames.materialize(
            ranked.withColumn(
                "bound", F.max("distance").over(Window.partitionBy("query"))
            ),
            "hamming",
        )
        is_covered = F.col("bound") < len(segments) * (radius + 1)
        finished.append(best.filter(is_covered))
        best = best.filter(~is_covered)
        if best.isEmpty():
            break
    drop_scratch_tables(items)
    lists = union_by_name(finished).selectExpr(
        "query AS code", "rank", "id AS neighbour_id", "distance"
    )
    return skew_join(queries.withColumnRenamed("id", "query_id"), lists, ["code"]).drop(
        "code"
    )


def _compute_sign_codes(vectors: pa.Array) -> list:
    sizes = arrays.lengths(vectors)
    n_words = -(-sizes // _WORD_BITS)
    starts = _WORD_BITS * arrays.offsets(n_words)
    bits = np.zeros(starts[-1], bool)
    bits[arrays.concat_ranges(starts[:-1], sizes)] = (
        vectors.flatten().fill_null(0).to_numpy() > 0
    )
    return [arrays.as_lists(np.packbits(bits, bitorder="little").view("<i8"), n_words)]


def _select_valid_codes(rows: DataFrame, id_column: str) -> DataFrame:
    typed = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col("code").cast("array<long>").alias("code"),
    )
    return typed.filter("id IS NOT NULL AND size(code) > 0").distinct()


def _plan_segments(n_words: int, n_items: int) -> list[_Segment]:
    per_word = max(2, round(_WORD_BITS / math.log2(max(n_items / _CODES_PER_KEY, 2))))
    edges = [_WORD_BITS * number // per_word for number in range(per_word + 1)]
    return [
        _Segment(word, start, end - start)
        for word in range(n_words)
        for start, end in pairwise(edges)
    ]


def _words(code: str, segments: list[_Segment]) -> list[Column]:
    return [
        F.coalesce(F.get(code, word), F.lit(0)) for word in range(segments[-1].word + 1)
    ]


def _explode_segments(
    rows: DataFrame, code: str, segments: list[_Segment]
) -> DataFrame:
    """Each row once per ``segment``, with its ``key`` there."""
    keys = F.array(*(segment.of(_words(code, segments)) for segment in segments))
    return rows.select("*", F.posexplode(keys).alias("segment", "key"))


def _find_verified_candidates(
    asking: DataFrame, items: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """The items that a ``query`` meets for the first time at this radius, if they are within its ``bound``."""
    width = F.lit([segment.width for segment in segments])[F.col("segment")]
    # Size estimates do not see that a query makes many probes. So queries are spread first, and nothing is broadcast.
    spread = asking.repartition(
        frames.get_shuffle_partitions(asking.sparkSession), "query"
    )
    probes = _explode_segments(spread, "query", segments).withColumn("bit", width)
    for still_to_flip in range(radius, 0, -1):
        # Each flip is of a lower bit than the one before, and leaves room for the rest.
        lower_bits = F.explode(F.sequence(F.lit(still_to_flip - 1), F.col("bit") - 1))
        probes = probes.filter(F.col("bit") >= still_to_flip).withColumn(
            "bit", lower_bits
        )
        probes = probes.withColumn("key", F.expr("key ^ shiftleft(1L, bit)"))

    differing = [
        left.bitwiseXOR(right)
        for left, right in zip(_words("query", segments), _words("code", segments))
    ]
    distance = sum(map(F.bit_count, differing))
    meetings = (
        F.bit_count(segment.of(differing)) * len(segments) + number
        for number, segment in enumerate(segments)
    )
    is_first_meeting = F.least(*meetings) == radius * len(segments) + F.col("segment")
    met = skew_join(
        probes.drop("bit").hint("merge"),
        _explode_segments(items, "code", segments),
        ["key", "segment"],
    )
    return met.filter((distance <= F.col("bound")) & is_first_meeting).select(
        "query", distance.alias("distance"), "id"
    )

"""Fuzzy joins by edit distance, using trigram prefix filtering to avoid comparing all pairs in a group.

An edit removes at most three of a string's trigrams. Given a fixed trigram order per group, two strings
within k edits must therefore share one of their first 3k + 1 trigrams. Ordering the rarest first keeps
common prefixes and suffixes from generating candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.grouping import top_per_group
from fibrescout.operators.joins import skew_join
from fibrescout.storage import materialize

_NGRAM_SIZE = 3


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return all distinct ``keys`` and string pairs within ``max_edits``, with their ``edit_distance``.

    The join is exact: there are no false negatives.
    """
    pairs = find_candidate_pairs(left, right, keys, left_col, right_col, max_edits)
    distance = F.levenshtein(left_col, right_col, max_edits)
    return (
        pairs.withColumn("edit_distance", distance)
        .filter("edit_distance >= 0")
        .distinct()
    )


def find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return string pairs of similar length with matching ``keys``, one row per shared rare trigram."""
    left_texts, right_texts = (
        df.select(
            *keys, F.col(text_col).alias("_text"), F.lit(is_left).alias("_is_left")
        )
        for df, text_col, is_left in ((left, left_col, True), (right, right_col, False))
    )
    ngram_index = materialize(
        _select_rarest_ngrams(
            left_texts.union(right_texts).dropna().distinct(), keys, max_edits
        ),
        "trigrams",
    )
    left_index = ngram_index.filter("_is_left").select(
        *keys, "_gram", F.col("_text").alias(left_col)
    )
    right_index = ngram_index.filter("NOT _is_left").select(
        *keys, "_gram", F.col("_text").alias(right_col)
    )
    pairs = skew_join(left_index, right_index, [*keys, "_gram"]).drop("_gram")
    return pairs.filter(F.abs(F.length(left_col) - F.length(right_col)) <= max_edits)


def _select_rarest_ngrams(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return each string's rarest n-grams as ``_gram``, ranked by frequency within its group.

    Every string also gets an empty sentinel n-gram that sorts last. It is selected only for strings so short
    that the edits could remove all their trigrams, so those strings can still match each other.
    """
    padded_sql = f"concat(space({_NGRAM_SIZE - 1}), _text, space({_NGRAM_SIZE - 1}))"
    ngrams_sql = f"regexp_extract_all({padded_sql}, '(?s)(?=(.{{{_NGRAM_SIZE}}})).', 1)"
    ngrams = texts.withColumn(
        "_gram", F.expr(f"explode(array_union({ngrams_sql}, array('')))")
    )
    counts = ngrams.groupBy(*keys, "_gram").agg(
        F.count("*").alias("_texts"), F.count_if("_is_left").alias("_on_left")
    )
    # Force a sort-merge join: size estimates ignore the trigram explode, so a broadcast based on them is unsafe.
    ngrams_with_counts = skew_join(ngrams, counts.hint("merge"), [*keys, "_gram"])
    order_by = [F.col("_gram") == "", "_texts", "_gram"]
    rarest = top_per_group(
        ngrams_with_counts,
        texts.columns,
        order_by,
        _NGRAM_SIZE * max_edits + 1,
        "_rank",
    )
    return rarest.filter("_on_left BETWEEN 1 AND _texts - 1").select(
        *texts.columns, "_gram"
    )

"""Equi-joins for skewed join keys. Null keys never match."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A known hot key gets a few salts per shuffle partition, up to this limit.
MAX_SALTS = 2048

# Approximate minimum number of rows per split of a heavy lookup key.
ROWS_PER_PART = 250_000

# Key frequencies are estimated from a 1-in-N sample. The estimates only affect how work is partitioned.
_SAMPLE_ONE_IN = 64


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a salted inner, left, semi or anti join on ``keys``, returning the same rows as an unsalted join.

    The SQL predicate ``hot`` identifies known hot keys. Their left rows are salted with a hash of the
    ``spread_by`` columns, which is stable across task retries, and their right rows are replicated for every salt.

    Adaptive query execution (AQE) splits other hot keys using runtime statistics, but only if the join's shuffles
    are not shared. Spark would otherwise share them with an aggregation on the same keys just before or after
    the join, leaving the hot key in a single task; the salt prevents that. A side that turns out to be small is
    still broadcast.
    """
    salt_col, num_salts = "_salt", min(_target_split_count(left), MAX_SALTS)
    while salt_col in map(str.lower, left.columns):
        salt_col += "_"
    if hot is None:
        # Always 0, but written so that the optimizer cannot constant-fold it.
        left, right = (
            df.withColumn(salt_col, F.expr(f"pmod(hash(`{keys[0]}`), 1)"))
            for df in (left, right)
        )
    else:
        left = left.withColumn(
            salt_col,
            F.expr(f"if({hot}, pmod(hash({', '.join(spread_by)}), {num_salts}), 0)"),
        )
        right = _replicate_hot_rows(right, hot, num_salts, salt_col)
    return left.join(right, [*keys, salt_col], how).drop(salt_col)


def _replicate_hot_rows(
    df: DataFrame, hot: str, num_salts: int, salt_col: str
) -> DataFrame:
    """Replicate hot-key rows once per salt and assign salt 0 to all other rows.

    Uses a join because the optimizer estimates its size as the product of its inputs, but ignores rows added by an
    explode. The result is therefore broadcast only if that product is small or runtime statistics allow it.
    """
    salts = df.sparkSession.range(num_salts, numPartitions=1).selectExpr(
        "id >= 0 AS _is_hot", f"int(id) AS {salt_col}"
    )
    replicated = df.withColumn("_is_hot", F.expr(hot)).join(
        F.broadcast(salts), "_is_hot", "left"
    )
    return replicated.drop("_is_hot").fillna({salt_col: 0})


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    hot: str | None = None,
    spread_by: Sequence[str] = (),
    few_per_key: bool = False,
) -> DataFrame:
    """Left-join a lookup table that may contain duplicate keys, returning one row per match.

    AQE never splits the right side of a left join, so heavy keys (those filling much of one task's share of the
    lookup) are split here, and matching left rows are replicated to every split. Rows with a null key go to
    one split each, chosen by ``spread_by``. The plan is independent of data size, and a grouped or distinct lookup
    is computed once: key frequencies are estimated by reusing its shuffle. Set ``few_per_key`` to skip the estimate
    when the lookup's columns bound the number of distinct rows per key, regardless of source size.
    """
    lookup = lookup.filter(F.isnotnull(key))
    num_splits = (
        F.lit(1)
        if few_per_key
        else F.coalesce(
            F.try_element_at(_heavy_key_split_counts(lookup, key), key), F.lit(1)
        )
    )
    # If the split ID were nullable, Spark would push a filter on it below the lookup's shuffle, preventing reuse.
    split_id = F.coalesce(F.pmod(F.hash(*lookup.columns), num_splits), F.lit(0))
    split_lookup = lookup.withColumns({"_part": split_id, "_found": F.lit(True)})
    target_splits = F.when(F.isnull(key), F.array(F.hash(key, *spread_by))).otherwise(
        F.expr("sequence(0, _parts - 1)")
    )
    replicated = df.withColumn("_parts", num_splits).withColumn(
        "_part", F.explode_outer(target_splits)
    )
    if hot:
        joined = skew_join(
            replicated,
            split_lookup,
            [key, "_part"],
            "left",
            hot=hot,
            spread_by=spread_by,
        )
    else:
        joined = replicated.join(split_lookup, [key, "_part"], "left")
    # A heavy key always has matches, so a split that happens to be empty must not add an unmatched row.
    return joined.filter("_found OR _parts = 1").drop("_part", "_parts", "_found")


def _heavy_key_split_counts(lookup: DataFrame, key: str) -> Column:
    """Return a map from each heavy key to its number of splits.

    Each heavy key exceeds one split's share of the rows, so there are fewer than ``_target_split_count`` entries.
    """
    sampled_key = F.when(F.xxhash64(*lookup.columns) % _SAMPLE_ONE_IN == 0, F.col(key))
    key_counts = lookup.groupBy(sampled_key.alias("heavy")).agg(
        (F.count(sampled_key) * _SAMPLE_ONE_IN).alias("weight")
    )
    summary = key_counts.selectExpr(
        f"greatest(sum(weight) / {_target_split_count(lookup)}, {ROWS_PER_PART}) AS share",
        f"collect_list(struct(heavy, weight)) FILTER (WHERE weight > {ROWS_PER_PART}) AS large",
    )
    heavy_keys_sql = (
        "map_filter(map_from_entries(large), (key, weight) -> weight > share)"
    )
    return summary.selectExpr(
        f"transform_values({heavy_keys_sql}, (key, weight) -> int(ceil(weight / share)))"
    ).scalar()


def _target_split_count(df: DataFrame) -> int:
    """Return the number of splits needed for an even hash distribution: a few per shuffle partition."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if (
        num_partitions > 2000
        and conf.get("spark.shuffle.accurateBlockSkewedFactor", None) is None
    ):
        warnings.warn(
            "Set spark.shuffle.accurateBlockSkewedFactor, or hot keys go unseen beyond 2000 partitions"
        )
    return 4 * num_partitions

"""Grouping operators that reduce each group on the map side before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by an aggregation can replace an outer join: it needs one shuffle, and hot keys are
    partially aggregated before it.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compare_counts(columns: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count each distinct combination of ``columns`` in each named table, treating nulls as equal."""
    tagged = union_by_name(
        df.select(*columns, F.lit(True).alias(name)) for name, df in tables.items()
    )
    return tagged.groupBy(*columns).agg(*(F.count(name).alias(name) for name in tables))


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a filter on ``row_number`` on the map side too, so each task shuffles at most ``limit`` rows
    of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def rollup_members(
    df: DataFrame,
    levels: Sequence[str],
    member_cols: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute exact distinct member counts at every depth of a hierarchy; depth 0 is the grand total.

    ``conditions`` maps output columns to predicates: a member counts once in a group if any of its rows there
    matches. Deduplication uses a grouping key that includes the member, so even the grand total is
    distributed across all tasks. A null level value is its own group, distinguished from a total by ``depth``.
    """
    depth = sum(1 - F.grouping(level) for level in levels).cast("int").alias("depth")
    grouping_sets = [
        [*member_cols, *levels[:length]] for length in range(len(levels) + 1)
    ]
    members = (
        df.withColumns(dict(conditions))
        .groupingSets(grouping_sets, *member_cols, *levels)
        .agg(depth, *(F.bool_or(name).alias(name) for name in conditions))
    )
    return members.groupBy("depth", *levels).agg(
        *(F.count_if(name).alias(name) for name in conditions)
    )

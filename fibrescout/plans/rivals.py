"""Rival network coverage per address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.vocabulary import RIVAL_COLUMNS


def get_distinct_rival_reports(rivals: DataFrame) -> DataFrame:
    """Fill null rival flags with 0 and deduplicate. Conflicting reports for an address are all kept."""
    flags = (
        f"coalesce({column}, 0) AS {rival}" for rival, column in RIVAL_COLUMNS.items()
    )
    return rivals.selectExpr(
        "id_direccion", *flags, "ind_competencia AS competencia"
    ).distinct()


def aggregate_rival_presence(rivals: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Group by ``group_keys``, setting each rival to 1 if any report in the group flags it and 0 otherwise."""
    presence_flags = (
        F.expr(f"max(if({column} <> 0, 1, 0)) AS {rival}")
        for rival, column in RIVAL_COLUMNS.items()
    )
    return (
        rivals.filter("id_direccion IS NOT NULL")
        .groupBy(*group_keys)
        .agg(*presence_flags)
    )


def aggregate_rivals_by_address(
    rivals: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate rival presence by ``address_id``, cast to 32 bits to match the site key."""
    return aggregate_rival_presence(
        rivals, F.col("id_direccion").try_cast("int").alias("address_id"), *extra_keys
    )

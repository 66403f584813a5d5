"""Recover missing address ids by fuzzy matching on the address text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.text import fold_spelling
from fibrescout.operators.joins import skew_join
from fibrescout.operators.similarity import edit_distance_join
from fibrescout.plans.inventory import ADDRESS_COLUMN
from fibrescout.plans.registry import with_registry_keys
from fibrescout.storage import materialize

_RAW_ADDRESS_COLUMNS = ["nombre_comuna", "nombre_calle", "numero_municipal"]
_NORMALIZED_COLUMNS = ["district", "street", "number"]
_BLOCKING_KEYS = ["district", "number"]


def _with_normalized_address(addresses: DataFrame, raw_columns: list[str]) -> DataFrame:
    return addresses.withColumns(
        {
            name: fold_spelling(raw_column)
            for name, raw_column in zip(_NORMALIZED_COLUMNS, raw_columns)
        }
    )


def fuzzy_match_addresses(
    ports: DataFrame, registry: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the closest inventory address for each registry address without a valid id.

    District and house number must match after normalizing case, accents and whitespace. Street names may differ
    by an edit distance of up to ``max_edits``. Matches with ``candidates`` above 1 are ambiguous and need review.
    """
    addresses_without_id = (
        with_registry_keys(registry)
        .filter("address_id IS NULL")
        .select(*_RAW_ADDRESS_COLUMNS)
        .distinct()
    )
    registry_addresses = materialize(
        _with_normalized_address(addresses_without_id, _RAW_ADDRESS_COLUMNS),
        "addresses",
    )
    registry_streets = (
        registry_addresses.select(*_NORMALIZED_COLUMNS).dropna().distinct()
    )

    port_address_columns = ["comuna", "calle", "altura"]
    port_addresses = _with_normalized_address(
        ports.filter(F.isnotnull(ADDRESS_COLUMN))
        .select(ADDRESS_COLUMN, *port_address_columns)
        .distinct(),
        port_address_columns,
    )
    block_matches = skew_join(
        port_addresses,
        registry_streets.select(*_BLOCKING_KEYS).distinct(),
        _BLOCKING_KEYS,
        "left_semi",
    )
    candidates = materialize(
        block_matches.selectExpr(
            *_BLOCKING_KEYS, "street AS known_street", ADDRESS_COLUMN
        ),
        "addresses",
    )

    similar_streets = edit_distance_join(
        registry_streets,
        candidates.drop(ADDRESS_COLUMN).distinct(),
        _BLOCKING_KEYS,
        "street",
        "known_street",
        max_edits,
    )
    matches = (
        skew_join(candidates, similar_streets, [*_BLOCKING_KEYS, "known_street"])
        .groupBy(*_NORMALIZED_COLUMNS)
        .agg(
            F.min(F.struct("edit_distance", ADDRESS_COLUMN)).alias("best"),
            F.count_distinct(ADDRESS_COLUMN).alias("candidates"),
        )
    )
    return skew_join(registry_addresses, matches, _NORMALIZED_COLUMNS, "left").select(
        *_RAW_ADDRESS_COLUMNS,
        F.col("best")[ADDRESS_COLUMN].alias("address_id"),
        "best.edit_distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )

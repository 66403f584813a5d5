"""Check that the tax ids used as join keys in the daily job are valid and correctly formatted for joining."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.tax_ids import has_valid_check_digit, join_form, normalize_rut
from fibrescout.operators.grouping import union_by_name
from fibrescout.sources.definitions import (
    HOLDINGS,
    LEGAL_NAMES,
    PORTFOLIO,
    REGISTRY,
    SEGMENTS,
    Source,
)

TAX_ID_COLUMNS = {
    REGISTRY: "rut_cliente",
    SEGMENTS: "rut10",
    LEGAL_NAMES: "rut10",
    PORTFOLIO: "rut_hija",
    HOLDINGS: "rut_cliente",
}

# The sources whose tax ids are joined as stored, without padding.
_RAW_JOIN_KEY_SOURCES = (SEGMENTS.name, LEGAL_NAMES.name)


def validate_tax_ids(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Classify each distinct tax id per source as ``ok``, ``repairable``, ``bad_check`` or ``malformed``.

    A repairable id is valid and fails to join only because of its formatting.
    """
    raw_ids = union_by_name(
        df.select(
            F.lit(source.name).alias("source"),
            F.col(TAX_ID_COLUMNS[source]).alias("raw_id"),
        )
        for source, df in tables.items()
    )
    distinct_ids = (
        raw_ids.dropna()
        .groupBy("source", "raw_id")
        .agg(F.count("*").alias("row_count"))
    )
    validated = distinct_ids.withColumn("tidy_id", normalize_rut("raw_id")).withColumn(
        "valid", has_valid_check_digit("tidy_id")
    )
    normalized_id = F.col("tidy_id")
    is_valid = F.col("valid")
    join_key = F.when(
        F.col("source").isin(*_RAW_JOIN_KEY_SOURCES), F.col("raw_id")
    ).otherwise(join_form("raw_id"))
    status = (
        F.when(normalized_id.isNull(), "malformed")
        .when(~is_valid, "bad_check")
        .when(normalized_id == join_key, "ok")
        .otherwise("repairable")
    )
    return validated.select(
        "source",
        "raw_id",
        "row_count",
        status.alias("status"),
        F.when(is_valid, normalized_id).alias("clean_rut"),
    )

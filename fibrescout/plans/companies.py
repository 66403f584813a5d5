"""Company attributes keyed by ``rut``: segment, legal name, sales staff and product holdings.

The segment and legal name sources store a normalized rut. Portfolio and holdings store it as entered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.functions import tax_ids
from fibrescout.operators.joins import lookup_join
from fibrescout.vocabulary import PRODUCT_COLUMNS, SALES_LEVELS, TARGET_SEGMENTS


def select_segments(segments: DataFrame) -> DataFrame:
    """Select ``rut`` and ``segmento`` from the segments source."""
    return segments.selectExpr("rut10 AS rut", "segmento_propuesto AS segmento")


def select_legal_names(legal_names: DataFrame) -> DataFrame:
    """Select ``rut`` and ``razon_social`` from the legal names source."""
    return legal_names.selectExpr("rut10 AS rut", "razon_social")


def select_sales_staff(portfolio: DataFrame) -> DataFrame:
    """Select the normalized ``rut`` and the five levels of sales staff."""
    levels = (F.expr(f"{column} AS {level}") for level, column in SALES_LEVELS.items())
    return portfolio.select(tax_ids.join_form("rut_hija").alias("rut"), *levels)


def get_account_executives(portfolio: DataFrame) -> DataFrame:
    """Return distinct company and account executive pairs, excluding null or empty executive names."""
    return (
        select_sales_staff(portfolio)
        .filter("ejecutivo <> ''")
        .select("rut", "ejecutivo")
        .distinct()
    )


def select_holdings(holdings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the normalized ``rut``, the seven raw product counts and any ``extra_columns``."""
    counts = (
        F.expr(f"{column} AS {product}") for product, column in PRODUCT_COLUMNS.items()
    )
    return holdings.select(
        tax_ids.join_form("rut_cliente").alias("rut"), *counts, *extra_columns
    )


def clean_product_count(product: str) -> Column:
    """Replace null and negative product counts with 0."""
    return F.greatest(product, F.lit(0))


def get_max_holdings(holdings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum count of each product per company, treating null and negative counts as 0."""
    return (
        select_holdings(holdings.filter("rut_cliente IS NOT NULL"), *extra_keys)
        .groupBy("rut", *extra_keys)
        .agg(
            *(
                F.max(clean_product_count(product)).alias(product)
                for product in PRODUCT_COLUMNS
            )
        )
    )


def filter_target_segments(
    segments: DataFrame, target_segments: Sequence[str] = TARGET_SEGMENTS
) -> DataFrame:
    """Keep rows with a non-null ``rut`` and a segment that exactly matches one of ``target_segments``."""
    return select_segments(segments).filter(
        F.isnotnull("rut") & F.col("segmento").isin(*target_segments)
    )


def get_target_companies(
    segments: DataFrame, target_segments: Sequence[str] = TARGET_SEGMENTS
) -> DataFrame:
    """Return one row per target company, keeping the alphabetically first target segment on conflict."""
    return (
        filter_target_segments(segments, target_segments)
        .groupBy("rut")
        .agg(F.min("segmento").alias("segmento"))
    )


def join_company_lookups(companies: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join each lookup on ``rut``, producing one row per combination of matches.

    Lookups are deduplicated before the join, so duplicates cause no fan-out and distinct input stays distinct.
    """
    for lookup in lookups:
        companies = lookup_join(companies, lookup.distinct(), "rut")
    return companies


def build_company_profiles(
    segments: DataFrame,
    legal_names: DataFrame,
    portfolio: DataFrame,
    holdings: DataFrame,
    target_segments: Sequence[str] = TARGET_SEGMENTS,
) -> DataFrame:
    """Return every distinct combination of legal name, holdings and sales staff for each target company."""
    companies = filter_target_segments(segments, target_segments).distinct()
    profiles = join_company_lookups(
        companies,
        select_legal_names(legal_names),
        select_holdings(holdings),
        select_sales_staff(portfolio),
    )
    return profiles.select(
        "rut",
        tax_ids.display_form("rut").alias("rutdv"),
        "segmento",
        "razon_social",
        *PRODUCT_COLUMNS,
        *SALES_LEVELS,
    )

"""Queries that run each lookup and join of the daily job in isolation, for tracing values and join fan-out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout.plans.companies import (
    select_holdings,
    select_legal_names,
    select_segments,
    select_sales_staff,
    filter_target_segments,
    join_company_lookups,
)
from fibrescout.plans.enrichment import (
    with_projects,
    with_registration,
    with_rivals,
    with_subscriptions,
)
from fibrescout.plans.footprint import join_ports_to_companies
from fibrescout.plans.queries import inventory_dedup
from fibrescout.plans.registry import get_company_sites
from fibrescout.sources.definitions import (
    HOLDINGS,
    LEGAL_NAMES,
    PORTFOLIO,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SEGMENTS,
    SUBSCRIPTIONS,
)
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import REPORT_DATE


def company_segments(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return company segments for the process month, including duplicates."""
    return select_segments(
        open_sources(spark, data_dir).current_rows(SEGMENTS, process_date)
    )


def company_legal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct legal names of each company."""
    return select_legal_names(
        open_sources(spark, data_dir).table(LEGAL_NAMES)
    ).distinct()


def sales_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's sales staff keyed by rut, including duplicates."""
    return select_sales_staff(open_sources(spark, data_dir).table(PORTFOLIO))


def product_holdings(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the latest month's product counts keyed by company rut, including duplicates."""
    return select_holdings(
        open_sources(spark, data_dir).current_rows(HOLDINGS, process_date)
    )


def target_segment_filter(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the target companies, with one row per company and target segment."""
    return filter_target_segments(
        open_sources(spark, data_dir).current_rows(SEGMENTS, process_date)
    ).distinct()


def join_registered_address(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the deduplicated ports at registered sites."""
    registry = open_sources(spark, data_dir).table(REGISTRY)
    ports = with_registration(inventory_dedup(spark, data_dir, process_date), registry)
    return ports.filter("registered").drop("registered")


def join_address_companies(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join deduplicated ports to the companies registered at their site, one row per port and company."""
    company_sites = get_company_sites(open_sources(spark, data_dir).table(REGISTRY))
    return join_ports_to_companies(
        inventory_dedup(spark, data_dir, process_date), company_sites
    )


def join_subscriptions(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join deduplicated ports to the holders and products of their line."""
    subscriptions = open_sources(spark, data_dir).current_rows(
        SUBSCRIPTIONS, process_date
    )
    return with_subscriptions(
        inventory_dedup(spark, data_dir, process_date), subscriptions
    )


def join_competitors(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join deduplicated ports to the rival reports for their address."""
    rivals = open_sources(spark, data_dir).current_rows(RIVALS, process_date)
    return with_rivals(inventory_dedup(spark, data_dir, process_date), rivals)


def join_projects(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join deduplicated ports to the state of their rollout project."""
    projects = open_sources(spark, data_dir).table(PROJECTS)
    return with_projects(
        inventory_dedup(spark, data_dir, process_date), projects, process_date
    )


def join_segments(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join each company's sites to its segments, including non-target segments."""
    company_sites = get_company_sites(open_sources(spark, data_dir).table(REGISTRY))
    return join_company_lookups(
        company_sites, company_segments(spark, data_dir, process_date)
    )


def join_legal_names(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join target companies to their legal names."""
    return join_company_lookups(
        target_segment_filter(spark, data_dir, process_date),
        company_legal_names(spark, data_dir),
    )


def join_portfolio(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join target companies to their sales staff."""
    return join_company_lookups(
        target_segment_filter(spark, data_dir, process_date),
        sales_portfolio(spark, data_dir),
    )


def join_holdings(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Join target companies to their product counts."""
    holdings = product_holdings(spark, data_dir, process_date)
    return join_company_lookups(
        target_segment_filter(spark, data_dir, process_date), holdings
    )

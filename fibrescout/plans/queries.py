"""Named queries that build the prospect table and its stages from a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout.functions.rules import free_month_flag
from fibrescout.plans.companies import build_company_profiles
from fibrescout.plans.enrichment import classify_ports, enrich_ports
from fibrescout.plans.footprint import CORRECTED_OPTIONS, build_footprint
from fibrescout.plans.inventory import deduplicate_ports, label_ports, parse_ports
from fibrescout.plans.projects import get_project_states
from fibrescout.plans.registry import (
    build_company_site_bridge,
    build_exchange_keys,
    count_site_id_variants,
)
from fibrescout.plans.rivals import get_distinct_rival_reports
from fibrescout.plans.schema import ENRICHED_PORT_SCHEMA
from fibrescout.plans.sites import find_prospects, compute_site_states
from fibrescout.plans.subscriptions import aggregate_line_products
from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    LEGAL_NAMES,
    PORTFOLIO,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SEGMENTS,
    SUBSCRIPTIONS,
)
from fibrescout.sources.landing import read_landed
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import REPORT_DATE


def footprint(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Build the prospect table: target companies at fibre sites, with line, rollout, rival and account data."""
    return build_footprint(
        open_sources(spark, data_dir).inputs(process_date), process_date
    )


def footprint_corrected(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Build the prospect table with exact site keys and corrected states for vacant ports."""
    return build_footprint(
        open_sources(spark, data_dir).inputs(process_date),
        process_date,
        CORRECTED_OPTIONS,
    )


def inventory_typed(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Parse the latest ORC inventory snapshot into typed port columns."""
    return parse_ports(read_landed(spark, data_dir, INVENTORY, process_date))


def inventory_dedup(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Deduplicate the latest inventory to one port per line and one per vacant site key."""
    return deduplicate_ports(
        parse_ports(open_sources(spark, data_dir).current_rows(INVENTORY, process_date))
    )


def inventory_enriched(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Enrich all deduplicated ports, including residential ones, with subscriptions, rivals and rollout state."""
    inventory, *lookups = open_sources(spark, data_dir).current(
        process_date, INVENTORY, SUBSCRIPTIONS, RIVALS, PROJECTS
    )
    ports = deduplicate_ports(parse_ports(inventory))
    return enrich_ports(ports, *lookups, process_date).select(
        *ENRICHED_PORT_SCHEMA.names
    )


def line_status(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the state of every raw port under both the published and the corrected rule."""
    return label_ports(
        parse_ports(open_sources(spark, data_dir).current_rows(INVENTORY, process_date))
    )


def commercial_address_flag(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Flag deduplicated ports as commercial based on the registry or the line holder's segment."""
    inventory, registry, subscriptions = open_sources(spark, data_dir).current(
        process_date, INVENTORY, REGISTRY, SUBSCRIPTIONS
    )
    return classify_ports(
        deduplicate_ports(parse_ports(inventory)), registry, subscriptions
    )


def address_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the many-to-many bridge table between companies and sites."""
    return build_company_site_bridge(open_sources(spark, data_dir).table(REGISTRY))


def address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registry rows and distinct companies for each pair of unparsed site ids."""
    return count_site_id_variants(open_sources(spark, data_dir).table(REGISTRY))


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry's composite string keys for matching with external systems."""
    return build_exchange_keys(open_sources(spark, data_dir).table(REGISTRY))


def subscription_rollup(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate products and speeds per line and holder across all daily partitions of the latest month."""
    return aggregate_line_products(
        read_landed(spark, data_dir, SUBSCRIPTIONS, process_date, by_day=True)
    )


def competitor_flags(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the rival reports in the process month's partition, flagged for free-month offer eligibility."""
    reports = get_distinct_rival_reports(
        read_landed(spark, data_dir, RIVALS, process_date)
    )
    return reports.withColumn("mes_gratis", free_month_flag())


def project_status(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the state, release date and weeks since release of each rollout project."""
    return get_project_states(
        open_sources(spark, data_dir).table(PROJECTS), process_date
    )


def company_profile(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return each target company with its legal name, holdings and sales staff."""
    sources = open_sources(spark, data_dir)
    return build_company_profiles(
        *sources.current(process_date, SEGMENTS, LEGAL_NAMES, PORTFOLIO, HOLDINGS)
    )


def site_availability(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """One true state for each fibre site."""
    return compute_site_states(
        open_sources(spark, data_dir).current_rows(INVENTORY, process_date)
    )


def prospect_sites(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return one row per target company and fibre site where it is registered."""
    return find_prospects(
        *open_sources(spark, data_dir).current(
            process_date, INVENTORY, REGISTRY, SEGMENTS
        )
    )

"""Named data-quality queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout import storage
from fibrescout.plans.inventory import parse_ports
from fibrescout.quality.address_match import fuzzy_match_addresses
from fibrescout.quality.billing import find_holder_mismatches, reconcile_lines
from fibrescout.quality.deliveries import check_load_completeness, build_slice_manifest
from fibrescout.quality.duplicates import (
    find_line_conflicts,
    find_vacant_key_collisions,
)
from fibrescout.quality.missed_prospects import (
    compare_corrections,
    find_formatting_misses,
)
from fibrescout.quality.profile import KEY_COLUMNS, profile_columns, find_frequent_keys
from fibrescout.quality.quarantine import quarantine_inventory
from fibrescout.quality.row_flow import build_district_funnel, measure_lookup_fanout
from fibrescout.quality.tax_ids import TAX_ID_COLUMNS, validate_tax_ids
from fibrescout.sources.definitions import (
    ALL_SOURCES,
    DATED_SOURCES,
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
from fibrescout.sources.landing import land_in_scratch
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import REPORT_DATE


def source_slice_manifest(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """List the partition that a run reads from each source, with its row count and age."""
    return build_slice_manifest(
        land_in_scratch(open_sources(spark, data_dir)), process_date
    )


def source_load_completeness(
    spark: SparkSession, data_dir: str, suspect_below: float = 0.5
) -> DataFrame:
    """Compare each dated load's size with the previous load to detect incomplete or duplicate loads."""
    return check_load_completeness(
        open_sources(spark, data_dir).tables(*DATED_SOURCES), suspect_below
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for nulls, empty strings, padding, cardinality and maximum length."""
    return profile_columns(open_sources(spark, data_dir).tables(*ALL_SOURCES))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values, such as placeholders and defaults, that make up 1% or more of a key column."""
    return find_frequent_keys(open_sources(spark, data_dir).tables(*KEY_COLUMNS))


def tax_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tax id and flag those that fail to join only because of formatting."""
    return validate_tax_ids(open_sources(spark, data_dir).tables(*TAX_ID_COLUMNS))


def inventory_quarantine(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Split the latest snapshot into clean and quarantine directories; return the invalid values with reasons."""
    inventory = open_sources(spark, data_dir).current_rows(INVENTORY, process_date)
    return quarantine_inventory(
        inventory, storage.new_work_path(spark, "inventory")
    ).select(
        "id_direccion_xygo",
        "id_dependencia_xygo",
        "osp_areatel",
        "osp_idavba",
        "osp_lat",
        "osp_lon",
        "reasons",
    )


def inventory_line_conflicts(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find lines listed at multiple sites and flag whether deduplication drops the site that has a company."""
    inventory, registry = open_sources(spark, data_dir).current(
        process_date, INVENTORY, REGISTRY
    )
    return find_line_conflicts(parse_ports(inventory), registry)


def vacant_key_collisions(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find vacant sites whose deduplication keys collide in the daily job."""
    return find_vacant_key_collisions(
        parse_ports(open_sources(spark, data_dir).current_rows(INVENTORY, process_date))
    )


def lookup_fanout_audit(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find lookup keys whose conflicting rows cause join fan-out in the prospect table."""
    lookups = open_sources(spark, data_dir).current(
        process_date,
        SUBSCRIPTIONS,
        RIVALS,
        PROJECTS,
        SEGMENTS,
        LEGAL_NAMES,
        PORTFOLIO,
        HOLDINGS,
    )
    return measure_lookup_fanout(*lookups, process_date)


def footprint_funnel(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Report row loss and join fan-out between the port inventory and the prospect table, per district."""
    return build_district_funnel(
        open_sources(spark, data_dir).inputs(process_date), process_date
    )


def line_reconciliation(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find inventory lines without a valid subscription, and subscriptions without a port."""
    return reconcile_lines(
        *open_sources(spark, data_dir).current(process_date, INVENTORY, SUBSCRIPTIONS)
    )


def holder_mismatch(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find lines at company sites whose account holder is not one of the companies registered there."""
    inventory, registry, subscriptions = open_sources(spark, data_dir).current(
        process_date, INVENTORY, REGISTRY, SUBSCRIPTIONS
    )
    return find_holder_mismatches(parse_ports(inventory), registry, subscriptions)


def address_text_match(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Resolve missing registry address ids by fuzzy matching on the address text."""
    inventory, registry = open_sources(spark, data_dir).current(
        process_date, INVENTORY, REGISTRY
    )
    return fuzzy_match_addresses(parse_ports(inventory), registry)


def correction_impact(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Count the prospect rows that the two corrections would relabel and recover, per district."""
    return compare_corrections(
        open_sources(spark, data_dir).inputs(process_date), process_date
    )


def recoverable_prospects(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find prospects that are missed only because a valid tax id or a segment is formatted differently."""
    return find_formatting_misses(
        *open_sources(spark, data_dir).current(
            process_date, INVENTORY, REGISTRY, SEGMENTS
        )
    )

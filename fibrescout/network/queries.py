"""Named network-planning queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout import storage
from fibrescout.network.demand import (
    demand_by_equipment,
    take_up_by_cohort,
    take_up_by_project,
)
from fibrescout.network.expansion import nearest_fibre, unserved_zones
from fibrescout.network.market_size import estimate_companies, store_district_sketches
from fibrescout.network.reach import (
    coverage_by_company,
    coverage_by_territory,
    rival_overlaps,
)
from fibrescout.plans.sites import compute_site_states
from fibrescout.sources.definitions import (
    INVENTORY,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SEGMENTS,
    Source,
)
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import REPORT_DATE


def _read_sites_and_sources(
    spark: SparkSession, data_dir: str, process_date: date, *others: Source
) -> list[DataFrame]:
    """Return the site states, followed by the current rows of each source in ``others``."""
    inventory, *other_dfs = open_sources(spark, data_dir).current(
        process_date, INVENTORY, *others
    )
    return [compute_site_states(inventory), *other_dfs]


def company_coverage(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Count the sites with fibre coverage for each registered company."""
    return coverage_by_company(
        *_read_sites_and_sources(spark, data_dir, process_date, REGISTRY)
    )


def district_coverage(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the share of target companies with fibre coverage by region, province and district."""
    return coverage_by_territory(
        *_read_sites_and_sources(spark, data_dir, process_date, REGISTRY, SEGMENTS)
    )


def rival_overlap(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the pairwise overlap of rival networks across the addresses in our fibre footprint."""
    return rival_overlaps(
        *_read_sites_and_sources(spark, data_dir, process_date, RIVALS)
    )


def project_take_up(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Compute take-up and the number of remaining prospects for each rollout project."""
    inputs = _read_sites_and_sources(
        spark, data_dir, process_date, REGISTRY, SEGMENTS, PROJECTS
    )
    return take_up_by_project(*inputs, process_date)


def equipment_demand(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """List equipment boxes with pending demand from company sites, and whether their free capacity covers it."""
    return demand_by_equipment(
        *_read_sites_and_sources(spark, data_dir, process_date, REGISTRY, SEGMENTS)
    )


def nearest_available_address(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find the nearest available fibre within 200 metres of each company address outside the network."""
    return nearest_fibre(
        *open_sources(spark, data_dir).current(process_date, INVENTORY, REGISTRY)
    )


def expansion_zones(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find contiguous zones of companies that the network does not cover yet."""
    return unserved_zones(
        *open_sources(spark, data_dir).current(process_date, INVENTORY, REGISTRY)
    )


def approx_district_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate company counts per district, per region and overall by merging stored district sketches."""
    registry = open_sources(spark, data_dir).table(REGISTRY)
    return estimate_companies(
        store_district_sketches(registry, storage.new_work_path(spark, "sketches"))
    )


def release_cohort_take_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track take-up across snapshots for each quarterly cohort of released projects."""
    return take_up_by_cohort(
        *open_sources(spark, data_dir).tables(INVENTORY, PROJECTS).values()
    )

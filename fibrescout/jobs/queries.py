"""Named queries that run the publishing jobs against new targets and return the published data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fibrescout import storage
from fibrescout.history.trend import market_by_day
from fibrescout.jobs.call_list import CALL_LIST_SOURCES, run_call_list
from fibrescout.jobs.register import ProspectRegister
from fibrescout.plans.footprint import FootprintOptions, build_footprint
from fibrescout.plans.inventory import ADDRESS_COLUMN
from fibrescout.plans.schema import FOOTPRINT_SCHEMA
from fibrescout.session import create_session_with_catalog
from fibrescout.sources.landing import land_in_scratch
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import MONTHLY_REPORT_DATES, REPORT_DATE

ONE_DAY = timedelta(days=1)


def call_list_job(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Publish the three lead reports and the daily call list from date-partitioned sources; return the list."""
    sources = land_in_scratch(open_sources(spark, data_dir), *CALL_LIST_SOURCES)
    return run_call_list(sources, storage.new_work_path(spark, "calls"), process_date)

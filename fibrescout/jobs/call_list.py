"""Daily sales job: publishes three lead reports and a call list that flags opt-outs and recent calls."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout import storage
from fibrescout.operators.grouping import union_by_name
from fibrescout.plans.companies import get_target_companies
from fibrescout.plans.sites import find_prospects
from fibrescout.sales.campaigns import (
    find_copper_leads,
    build_free_month_call_list,
    get_top_leads,
)
from fibrescout.sales.outcomes import normalize_calls
from fibrescout.session import run_concurrently, with_adaptive_broadcasts
from fibrescout.sinks.day_folders import DayFolders
from fibrescout.sources.base import Sources
from fibrescout.sources.definitions import (
    HOLDINGS,
    INVENTORY,
    LEGAL_NAMES,
    PORTFOLIO,
    REGISTRY,
    RIVALS,
    SALES_CALLS,
    SEGMENTS,
)
from fibrescout.vocabulary import OPT_OUT

CALL_LIST_SOURCES = (
    INVENTORY,
    REGISTRY,
    SEGMENTS,
    RIVALS,
    LEGAL_NAMES,
    PORTFOLIO,
    HOLDINGS,
    SALES_CALLS,
)


def run_call_list(
    sources: Sources, root: str, process_date: date, *, rest_days: int = 14
) -> DataFrame:
    """Overwrite the daily partition of each report, then of ``call_list``, under ``root``; return the written list.

    All sources are opened first, so a missing load or column fails the run before anything is published.
    """
    spark = sources.spark
    inventory, registry, segments, rivals, legal_names, portfolio, holdings, calls = (
        sources.current(process_date, *CALL_LIST_SOURCES)
    )
    prospects_plan = find_prospects(inventory, registry, segments)
    prospects = storage.materialize(
        with_adaptive_broadcasts(prospects_plan), "prospects"
    )
    reports = {
        "free_month_campaign": build_free_month_call_list(
            prospects, rivals, legal_names, portfolio
        ),
        "copper_migration_leads": find_copper_leads(prospects, holdings),
        "top_leads_per_executive": get_top_leads(prospects, portfolio, holdings),
    }

    def publish(name: str, df: DataFrame) -> DataFrame:
        sink = DayFolders(spark, f"{root}/{name}")
        sink.replace_day(with_adaptive_broadcasts(df), process_date)
        return sink.read_day(process_date, df.schema)

    free_month_leads, copper_leads, top_leads = run_concurrently(
        spark, lambda report: publish(*report), reports.items()
    )
    storage.drop_scratch_tables(prospects)
    leads = merge_leads(free_month_leads, copper_leads, top_leads).join(
        get_target_companies(segments), "rut"
    )
    call_list = with_call_status(leads, calls, process_date, rest_days)
    columns = [
        "rut",
        "segmento",
        "free_month",
        "copper_migration",
        "best_rank",
        "last_call",
        "status",
    ]
    return publish("call_list", call_list.select(columns))


def merge_leads(
    free_month_leads: DataFrame, copper_leads: DataFrame, top_leads: DataFrame
) -> DataFrame:
    """Merge the three lead reports into one row per company, with its campaign flags and best rank."""
    lead_dfs = [
        free_month_leads.selectExpr("rut", "true AS free_month"),
        copper_leads.selectExpr("rut", "true AS copper_migration"),
        top_leads.select("rut", "lead_rank"),
    ]
    flags = (
        (F.count(name) > 0).alias(name) for name in ("free_month", "copper_migration")
    )
    return (
        union_by_name(lead_dfs)
        .groupBy("rut")
        .agg(*flags, F.min("lead_rank").alias("best_rank"))
    )


def with_call_status(
    leads: DataFrame, calls: DataFrame, process_date: date, rest_days: int
) -> DataFrame:
    """Add ``last_call`` and ``status``, ignoring calls after ``process_date``. Opt-outs, even undated, never expire."""
    call_history = (
        normalize_calls(calls)
        .filter(F.isnull("call_date") | (F.col("call_date") <= process_date))
        .groupBy("rut")
        .agg(
            F.max("call_date").alias("last_call"),
            F.bool_or(F.col("outcome") == OPT_OUT).alias("opted_out"),
        )
    )
    in_cooldown = F.datediff(F.lit(process_date), "last_call") <= rest_days
    status = (
        F.when(F.col("opted_out"), "opted_out")
        .when(in_cooldown, "resting")
        .otherwise("call")
    )
    return (
        leads.join(call_history, "rut", "left")
        .withColumn("status", status)
        .drop("opted_out")
    )

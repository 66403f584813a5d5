"""Month-over-month changes in competitors, companies and subscribers. The inputs contain all loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.functions.rules import load_month
from fibrescout.operators.timeline import (
    detect_column_changes,
    collect_periods,
    compute_transitions,
)
from fibrescout.plans.companies import get_max_holdings
from fibrescout.plans.rivals import aggregate_rival_presence
from fibrescout.plans.subscriptions import get_active_subscriptions
from fibrescout.vocabulary import PRODUCT_COLUMNS, RIVAL_COLUMNS, TARGET_SEGMENTS


def rival_presence_changes(rivals: DataFrame) -> DataFrame:
    """Return each competitor that ``entered`` or ``left`` an address since the address was last reported."""
    monthly_presence = aggregate_rival_presence(
        rivals, "id_direccion", load_month("period")
    )
    return detect_column_changes(
        monthly_presence, "id_direccion", list(RIVAL_COLUMNS)
    ).selectExpr(
        "id_direccion",
        "column AS rival",
        "period AS load_month",
        "previous_period AS previous_month",
        "if(after > before, 'entered', 'left') AS move",
    )


def holding_changes(holdings: DataFrame) -> DataFrame:
    """Return the product counts that changed since each company's previous reported month.

    If a month has multiple loads, the latest is used because it corrects the earlier ones.
    """
    holdings_by_load = get_max_holdings(holdings, "load_date").select(
        "*", load_month("period")
    )
    next_period = F.lead("period").over(Window.partitionBy("rut").orderBy("load_date"))
    monthly_holdings = holdings_by_load.withColumn("following", next_period).filter(
        "NOT following <=> period"
    )
    return detect_column_changes(
        monthly_holdings, "rut", list(PRODUCT_COLUMNS)
    ).selectExpr(
        "rut",
        "column AS product",
        "period AS load_month",
        "previous_period AS previous_month",
        "before AS held_before",
        "after AS held_after",
    )


def segment_transitions(segments: DataFrame) -> DataFrame:
    """Count companies by size segment before and after each load; ``target_change`` is 1 on target market entry."""
    monthly_segments = segments.select(
        "rut10", "segmento_propuesto", load_month("period")
    ).dropna()
    was_target, is_target = (
        F.when(F.col(name).isin(*TARGET_SEGMENTS), 1).otherwise(0)
        for name in ("segment_before", "segment_after")
    )
    return (
        compute_transitions(
            monthly_segments,
            collect_periods(segments, load_month()),
            "rut10",
            "segmento_propuesto",
        )
        .withColumnsRenamed(
            {
                "period": "load_month",
                "before": "segment_before",
                "after": "segment_after",
            }
        )
        .groupBy("load_month", "segment_before", "segment_after")
        .agg(F.count("*").alias("companies"))
        .withColumn("target_change", is_target - was_target)
    )


def line_churn(subscriptions: DataFrame) -> DataFrame:
    """Count opening, lost and gained lines per month, by each line's previous segment (current segment if new)."""
    active_lines = (
        get_active_subscriptions(subscriptions)
        .filter("service_id <> ''")
        .select("*", load_month("period"))
    )
    return (
        compute_transitions(
            active_lines,
            collect_periods(subscriptions, load_month()),
            "service_id",
            "segmento_contratado",
        )
        .withColumnRenamed("period", "load_month")
        .groupBy(
            "load_month",
            F.expr("if(was_present, before, after) AS segmento_contratado"),
        )
        .agg(
            F.count_if("was_present").alias("opening_lines"),
            F.count_if(~F.col("is_present")).alias("lost_lines"),
            F.count_if(~F.col("was_present")).alias("gained_lines"),
        )
        .withColumn("churn_rate", F.try_divide("lost_lines", "opening_lines"))
    )

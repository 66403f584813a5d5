"""Sales call outcomes. Calls and lines are aggregated by day before being combined, to avoid fan-out for chains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.functions.tax_ids import join_form
from fibrescout.functions.text import ascii_upper
from fibrescout.operators.grouping import first_per_group, union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.plans.subscriptions import get_active_subscriptions
from fibrescout.vocabulary import ANSWERED_OUTCOMES, PROMISING_OUTCOMES

# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def normalize_calls(calls: DataFrame) -> DataFrame:
    """Add the ``rut`` join key, and trim and uppercase the call outcome."""
    return calls.withColumns(
        {"rut": join_form("rut_cliente"), "outcome": ascii_upper(F.trim("outcome"))}
    )


def get_first_billing_dates(subscriptions: DataFrame) -> DataFrame:
    """Return the first billing date of each ``rut`` and ``line`` as ``sale_date``."""
    active_subscriptions = get_active_subscriptions(subscriptions).filter(
        "service_id <> '' AND rut_contratado IS NOT NULL"
    )
    grouped_lines = active_subscriptions.groupBy(
        join_form("rut_contratado").alias("rut"), F.col("service_id").alias("line")
    )
    return grouped_lines.agg(F.min("load_date").alias("sale_date"))


def attribute_sales(
    subscriptions: DataFrame, calls: DataFrame, lookback_days: int = 60
) -> DataFrame:
    """Attribute each new line to the latest promising call to its holder within ``lookback_days``, if any.

    Lines from the first loaded month are excluded because their start date is unknown. Ties between calls on
    the same day are broken by the highest call id.
    """
    (first_load_date,) = subscriptions.agg(F.min("load_date")).first()
    sales = get_first_billing_dates(subscriptions).filter(
        F.trunc("sale_date", "month") > F.lit(first_load_date)
    )
    promising_calls = (
        normalize_calls(calls)
        .filter(F.col("outcome").isin(*PROMISING_OUTCOMES))
        .dropna(subset=["rut", "call_date"])
    )
    daily_calls = first_per_group(
        promising_calls,
        ["rut", "call_date"],
        [F.desc("call_id"), F.asc_nulls_last("campaign")],
    )
    timeline = union_by_name(
        [
            daily_calls.selectExpr(
                "rut",
                "call_date AS day",
                "struct(call_id, call_date, campaign) AS call",
            ),
            sales.selectExpr("rut", "sale_date AS day", "sale_date").distinct(),
        ]
    )
    as_of_window = Window.partitionBy("rut").orderBy(
        "day", F.asc_nulls_first("sale_date")
    )
    latest_calls = timeline.select(
        "rut",
        "sale_date",
        F.last("call", ignorenulls=True).over(as_of_window).alias("call"),
    )
    attributed_calls = latest_calls.filter(
        F.datediff("sale_date", "call.call_date") <= lookback_days
    )
    return skew_join(sales, attributed_calls, ["rut", "sale_date"], "left").select(
        "rut", "line", "sale_date", "call.*"
    )


def compute_yield_by_attempt(
    calls: DataFrame, sales: DataFrame, companies: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Compute reach and sale rates by segment and attempt number, using the attributed ``sales``.

    All calls to a company on the same day count as one attempt, and numbering resets after a gap of more than
    ``max_gap_days``. ``mean_pause`` is the mean number of days since the previous attempt. Companies missing from
    ``companies`` get a null segment, and calls without a company or a date are excluded.
    """
    events = [
        normalize_calls(calls).select(
            "rut",
            "call_date",
            F.col("outcome").isin(*ANSWERED_OUTCOMES).alias("reached"),
        ),
        sales.selectExpr("rut", "call_date", "true AS sold"),
    ]
    events_by_day = (
        union_by_name(events)
        .dropna(subset=["rut", "call_date"])
        .groupBy("rut", "call_date")
    )
    company_window = Window.partitionBy("rut").orderBy("call_date")
    gap_days = F.datediff("call_date", F.lag("call_date").over(company_window))
    row_number = F.col("number")
    attempts = (
        events_by_day.agg(
            *(F.bool_or(name).alias(name) for name in ("reached", "sold"))
        )
        .withColumns(
            {
                "pause": F.when(gap_days <= max_gap_days, gap_days),
                "number": F.row_number().over(company_window),
            }
        )
        .withColumn(
            "attempt",
            row_number
            - F.max(F.when(F.isnull("pause"), row_number)).over(company_window)
            + 1,
        )
    )
    totals = (
        attempts.join(companies, "rut", "left")
        .groupBy("segmento", "attempt")
        .agg(
            F.count("*").alias("attempts"),
            *(F.count_if(name).alias(name) for name in ("reached", "sold")),
            F.avg("pause").alias("mean_pause"),
        )
    )
    return totals.selectExpr(
        "*", "reached / attempts AS reach_rate", "sold / attempts AS sale_rate"
    )


def compute_campaign_uplift(
    members: DataFrame,
    calls: DataFrame,
    subscriptions: DataFrame,
    window_days: int = 60,
) -> DataFrame:
    """Compute the conversion rate uplift of called companies over the control group, per campaign and segment.

    Calls and new lines count within ``window_days`` of a company's earliest start date in the campaign. Controls
    called by mistake stay in the control group. The ``lift`` confidence interval uses Newcombe's method,
    which combines two Wilson score intervals.
    """
    unique_members = (
        members.dropna(subset=["campaign", "rut10", "start_date"])
        .groupBy("campaign", F.col("rut10").alias("rut"))
        .agg(
            F.min("start_date").alias("start_date"),
            F.min("segmento").alias("segmento"),
            F.bool_or(F.col("control_ind").eqNullSafe(1)).alias("control"),
        )
    )
    call_days = (
        normalize_calls(calls)
        .groupBy("campaign", "rut")
        .agg(F.collect_set("call_date").alias("call_days"))
    )
    sale_days = (
        get_first_billing_dates(subscriptions)
        .groupBy("rut")
        .agg(F.collect_set("sale_date").alias("sale_days"))
    )

    def has_date_in_window(dates_col: str) -> Column:
        return F.exists(
            dates_col, lambda day: F.datediff(day, "start_date").between(0, window_days)
        ).eqNullSafe(True)

    is_control = F.col("control")
    was_called = has_date_in_window("call_days")
    has_converted = has_date_in_window("sale_days")
    group_conditions = {
        "called": ~is_control & was_called,
        "uncalled": ~is_control & ~was_called,
        "controls": is_control,
        "called_uptake": ~is_control & was_called & has_converted,
        "control_uptake": is_control & has_converted,
    }
    counts = (
        unique_members.join(call_days, ["campaign", "rut"], "left")
        .join(sale_days, "rut", "left")
        .groupBy("campaign", "segmento")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in group_conditions.items()
            )
        )
    )
    called_rate, called_low, called_high = _wilson_interval("called_uptake", "called")
    control_rate, control_low, control_high = _wilson_interval(
        "control_uptake", "controls"
    )
    lift = called_rate - control_rate
    return counts.withColumns(
        {
            "lift": lift,
            "lift_low": lift
            - F.hypot(called_rate - called_low, control_high - control_rate),
            "lift_high": lift
            + F.hypot(called_high - called_rate, control_rate - control_low),
        }
    )


def _wilson_interval(
    successes_col: str, trials_col: str
) -> tuple[Column, Column, Column]:
    """Return the success rate and the bounds of its Wilson score interval, or nulls if there were no trials."""
    successes = F.col(successes_col)
    trials = F.nullif(trials_col, F.lit(0))
    rate = successes / trials
    centre = successes + _Z_SCORE**2 / 2
    margin = _Z_SCORE * F.sqrt(successes * (1 - rate) + _Z_SCORE**2 / 4)
    return (
        rate,
        (centre - margin) / (trials + _Z_SCORE**2),
        (centre + margin) / (trials + _Z_SCORE**2),
    )

"""Period-over-period comparisons of a keyed table.

``states`` has one row per key and ``period``, so a key's window is bounded by the number of periods.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collect_periods(df: DataFrame, period_col: Column | str) -> list[date]:
    """Collect the sorted distinct dates in ``period_col``; at most one per calendar day, regardless of table size."""
    return sorted(day for (day,) in df.select(period_col).distinct().collect())


def _join_dates(
    df: DataFrame, columns: Mapping[str, Sequence[date | None]]
) -> DataFrame:
    """Join a date lookup table on its first column. Its size is bounded by the calendar, so it is broadcast."""
    table = pa.table(
        {name: pa.array(dates, pa.date32()) for name, dates in columns.items()}
    )
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(table)), next(iter(columns))
    )


def _with_adjacent_periods(states: DataFrame, periods: Sequence[date]) -> DataFrame:
    """Add each row's previous and next period, or null where there is none."""
    padded = [None, *periods, None]
    return _join_dates(
        states,
        {"period": periods, "period_before": padded[:-2], "period_after": padded[2:]},
    )


def get_latest_month_as_of(
    df: DataFrame, date_col: str, cutoffs: Mapping[date, date]
) -> DataFrame:
    """For each ``period`` in ``cutoffs``, return the latest month's rows as of that period's cutoff date."""
    days = collect_periods(df, date_col)
    date_lookup = {date_col: [], "period": []}
    for period, cutoff in cutoffs.items():
        eligible_days = [day for day in days if day <= cutoff]
        latest_month_days = [
            day for day in eligible_days if day >= eligible_days[-1].replace(day=1)
        ]
        date_lookup[date_col] += latest_month_days
        date_lookup["period"] += [period] * len(latest_month_days)
    return _join_dates(df, date_lookup)


def with_next_value(
    states: DataFrame, periods: Sequence[date], keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's value in the next period as ``next_value``, or null if the key is absent from that period."""
    window = Window.partitionBy(*keys).orderBy("period")
    next_value = F.when(
        F.lead("period").over(window) == F.col("period_after"),
        F.lead(value_col).over(window),
    )
    return _with_adjacent_periods(states, periods).withColumn("next_value", next_value)


def compute_transitions(
    df: DataFrame, periods: Sequence[date], key: str, value_col: str
) -> DataFrame:
    """Return each key's minimum value ``before`` and ``after`` every period transition in which it appears.

    A transition is identified by its later ``period``. ``was_present`` and ``is_present`` distinguish a missing
    key from a null value.
    """
    transitions = F.expr(
        "stack(2, period_after, false, nvl2(period_before, period, NULL), true) AS (step, ends_step)"
    )
    is_after = F.col("ends_step")
    return (
        _with_adjacent_periods(df, periods)
        .select(key, value_col, transitions)
        .dropna(subset="step")
        .groupBy(key, F.col("step").alias("period"))
        .agg(
            F.bool_or(~is_after).alias("was_present"),
            F.bool_or(is_after).alias("is_present"),
            F.min(F.when(~is_after, F.col(value_col))).alias("before"),
            F.min(F.when(is_after, F.col(value_col))).alias("after"),
        )
    )


def detect_column_changes(
    states: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row for each of ``columns`` that changed since the key's previous row.

    The result includes the ``column`` name, ``previous_period``, ``before`` and ``after``. Periods in which
    a key is absent are skipped.
    """
    window = Window.partitionBy(key).orderBy("period")
    stack_args = ", ".join(f"'{name}', previous.{name}, {name}" for name in columns)
    return (
        states.withColumn("previous", F.lag(F.struct("period", *columns)).over(window))
        .selectExpr(
            key,
            "period",
            "previous.period AS previous_period",
            f"stack({len(columns)}, {stack_args}) AS (column, before, after)",
        )
        .filter("before <> after")
    )


def build_validity_periods(
    states: DataFrame, periods: Sequence[date], key: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 intervals: one row per run of consecutive periods in which a key's value is unchanged.

    Each interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while open).
    The ``periods`` column holds the number of periods it spans.
    """
    window = Window.partitionBy(key, value_col).orderBy("period")
    is_consecutive = F.lag("period").over(window) == F.col("period_before")
    return (
        _with_adjacent_periods(states, periods)
        .withColumn("start", F.when(is_consecutive, None).otherwise(F.col("period")))
        .withColumn("valid_from", F.max("start").over(window))
        .groupBy(key, value_col, "valid_from")
        .agg(
            F.max_by("period_after", "period").alias("valid_to"),
            F.count("*").cast("int").alias("periods"),
        )
    )

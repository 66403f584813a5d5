"""Business rules for the derived columns of the prospect table."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibrescout.vocabulary import (
    AVAILABLE,
    BUSINESS_HOLDER_SEGMENTS,
    FREE_MONTH_RIVALS,
    FULL,
    OCCUPIED,
    UNKNOWN,
)


def port_state(is_occupied: Column, free_ports: Column) -> Column:
    """Classify a port as occupied, or else as available, full or unknown by free capacity (null if negative)."""
    return (
        F.when(is_occupied, OCCUPIED)
        .when(free_ports > 0, AVAILABLE)
        .when(free_ports == 0, FULL)
        .when(free_ports.isNull(), UNKNOWN)
    )


def line_state(
    line: Column, free_ports: Column, *, blank_line_is_vacant: bool = False
) -> Column:
    """Return the port state of an inventory row.

    The published rule treats any non-null line number as occupied, including the empty string that marks a
    vacant port. Set ``blank_line_is_vacant`` to treat empty strings as vacant.
    """
    return port_state(
        line != "" if blank_line_is_vacant else line.isNotNull(), free_ports
    )


def weeks_since(start: Column | str, end: Column | str) -> Column:
    """Return the weeks between two dates, rounded up: 1 for 1 to 7 days, and 0 for -6 to 0 days."""
    return F.ceil(F.datediff(end, start) / 7).cast("int")


def free_month_flag(competitor_columns: Sequence[str] = FREE_MONTH_RIVALS) -> Column:
    """Return 1 if any of the given competitor flags is set, else 0; never null."""
    return F.coalesce(
        *(F.when(F.col(name) != 0, 1) for name in competitor_columns), F.lit(0)
    )


def commercial_flag(is_registered: Column, holder_segment: Column) -> Column:
    """Return 1 if a company is registered at the site or the line holder is a business, else 0; never null."""
    return F.when(
        is_registered | holder_segment.isin(*BUSINESS_HOLDER_SEGMENTS), 1
    ).otherwise(0)


def load_month(alias: str = "load_month") -> Column:
    """Truncate ``load_date`` to the first day of the month."""
    return F.trunc("load_date", "month").alias(alias)

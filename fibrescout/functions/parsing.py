"""Parse numbers and dates from raw strings. Malformed input returns null, with or without ANSI mode.

Each parser validates the string against a regex before casting. This defines the accepted formats and avoids
the cost of Spark throwing and catching an exception for every malformed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATE_TYPE = "decimal(24,20)"

_INTEGER_PATTERN = r"\A[+-]?0*[0-9]{1,10}(?:\.[0-9]*)?\z"
_MANTISSA_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r"\z"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?[0-9]+\z"
_DATE_PATTERN = (
    r"(?s)\A *(?!0000)[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)? *\z"
)


def read_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer, truncating any fraction: ``007`` is 7, ``12.7`` is 12. Spaces are invalid."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def read_coordinate(text: Column) -> Column:
    """Parse a decimal with scale 20 and magnitude below 10000. Spaces and decimal commas are invalid."""
    decimal_value = text.try_cast(COORDINATE_TYPE)
    # Check the magnitude as a double first: an extreme exponent would make the decimal cast build a huge number.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-21, F.lit(0).cast(COORDINATE_TYPE)).when(
        magnitude < 1e5, decimal_value
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )


def read_date(text: Column) -> Column:
    """Parse a year, year-month or year-month-day as a date. A time after a full date is ignored."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))

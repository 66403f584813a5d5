"""Chilean tax ids (RUT): a body of digits followed by a modulo-11 check character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibrescout.functions.parsing import read_integer

RUT_LENGTH = 10

# Padded form of an empty or all-zero tax id; it does not identify a company.
BLANK_RUT = "0" * RUT_LENGTH

# Weights of the body's digits, from the right, and the check characters for remainders 0 to 10.
_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3, 4)
_CHECK_CHARACTERS = "0123456789K"


def join_form(typed: Column | str) -> Column:
    """Return the RUT join key: the last ten characters after left-padding with zeros."""
    return F.substring(F.concat(F.lit(BLANK_RUT), typed), -RUT_LENGTH, RUT_LENGTH)


def display_form(rut: Column | str) -> Column:
    """Format a RUT for display (``076123456K`` becomes ``76123456-K``); null if the body is not numeric."""
    body = read_integer(F.substring(rut, 1, RUT_LENGTH - 1))
    return F.concat(body.cast("string"), F.lit("-"), F.substring(rut, -1, 1))


def normalize_rut(typed: Column | str) -> Column:
    """Normalize a raw RUT that may contain dots, hyphens, spaces or a lowercase k; null if malformed."""
    cleaned = F.ltrim(F.translate(typed, "k.- ", "K"), F.lit("0"))
    return F.when(
        cleaned.rlike(r"\A[0-9]{1,9}[0-9K]\z"), F.lpad(cleaned, RUT_LENGTH, "0")
    )


def has_valid_check_digit(rut: Column | str) -> Column:
    """Check that the last character of a normalized RUT matches the checksum of its nine digits."""
    weighted_sum = sum(
        (F.ascii(F.substring(rut, RUT_LENGTH - offset, 1)) - ord("0")) * weight
        for offset, weight in enumerate(_WEIGHTS, start=1)
    )
    expected = F.substring(
        F.lit(_CHECK_CHARACTERS), F.pmod(-weighted_sum, F.lit(11)) + 1, 1
    )
    return expected == F.substring(rut, RUT_LENGTH, 1)

"""Text helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase and accented Spanish letters, and their uppercase ASCII equivalents.
_LETTERS = "abcdefghijklmnopqrstuvwxyzáéíóúüñÁÉÍÓÚÜÑ"
_NORMALIZED_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZAEIOUUNAEIOUUN"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def fold_spelling(text: Column | str) -> Column:
    """Uppercase the text, strip Spanish accents, and trim and collapse spaces; null if the result is empty."""
    return null_if_empty(
        F.regexp_replace(
            F.trim(F.translate(text, _LETTERS, _NORMALIZED_LETTERS)), " {2,}", " "
        )
    )


def format_sorted_array(values: Column) -> Column:
    """Sort a string array and format it as ``[a, b]``, or ``[]`` if empty."""
    return F.concat(F.lit("["), F.array_join(F.sort_array(values), ", "), F.lit("]"))

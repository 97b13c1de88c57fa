"""Text expressions. None of them depends on the locale or changes a text's Unicode form."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """A user's first and last name as entered; null unless both are known."""
    return F.concat("firstname", F.lit(" "), "lastname")


def empty_as_null(text: Column | str) -> Column:
    """Null for empty text, which is also how an empty partition value reads back."""
    return F.nullif(text, F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Raise a to z and leave every other letter alone."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lower A to Z and leave every other letter alone."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)

"""Identifiers made of a prefix and a number."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lpad, substr, when


def format_padded_id(prefix: str, number: Column, digits: int) -> Column:
    """Concatenate the prefix and the number, zero-padded to at least ``digits``. Longer numbers are not truncated."""
    text = number.cast("string")
    return concat(
        lit(prefix), when(number < 10**digits, lpad(text, digits, "0")).otherwise(text)
    )


def is_padded_id(identifier: Column, prefix: str) -> Column:
    """Return whether the identifier is the prefix followed by 1 to 18 digits, which always fit in a bigint."""
    return identifier.rlike(rf"\A\Q{prefix}\E[0-9]{{1,18}}\z")


def parse_id_number(identifier: Column, prefix: str) -> Column:
    """Extract the numeric part of an identifier that passes ``is_padded_id``."""
    return substr(identifier, lit(len(prefix) + 1)).try_cast("bigint")


def is_held_out(identifier: Column) -> Column:
    """Return whether a row belongs to the test set: the 20% of IDs that end in 0 or 5."""
    return identifier.endswith("0") | identifier.endswith("5")

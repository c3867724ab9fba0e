"""Column expressions for strings and arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements are faster than a single regex."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character), lit(""))
    return text


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())

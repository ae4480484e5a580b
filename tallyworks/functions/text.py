"""Name concatenation and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, regexp_extract_all

WORD_PATTERN = r"[\p{L}\p{N}]+"


def join_names(first_col: str, separator: str, second_col: str) -> Column:
    """Concatenate two name columns, keeping the separator even when a name is null."""
    return concat_ws("", first_col, lit(separator), second_col)


def words(*texts: str | Column) -> Column:
    """Tokenize the non-null texts into lowercase runs of Unicode letters and numbers, in order."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(WORD_PATTERN), 0)

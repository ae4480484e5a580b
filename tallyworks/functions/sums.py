"""Sum aggregations with a fixed result type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money_sum(amount: str | Column) -> Column:
    """Return the exact sum, or null if all amounts are null. Re-aggregating preserves the type."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(value: str | Column) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return zeroifnull(F.sum(value))

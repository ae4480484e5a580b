"""HyperLogLog sketches for approximate distinct counts that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2**14 HyperLogLog buckets: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(value: str | Column) -> Column:
    """Aggregate the non-null values into a sketch."""
    return hll_sketch_agg(value, SKETCH_BITS)


def estimate_distinct(sketch: str | Column) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))

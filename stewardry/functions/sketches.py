"""Mergeable sketches that approximate sets too large to shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
HLL_PRECISION = 14


def build_name_sketch(key: Column) -> Column:
    """Aggregate the distinct non-null keys into a HyperLogLog sketch.

    Keys are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(F.when(key.isNotNull(), F.xxhash64(key)), HLL_PRECISION)

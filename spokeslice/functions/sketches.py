"""Fixed-size sketches that can be merged across tasks, days and stores."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from spokeslice.functions.columns import ColumnOrName

# 2**14 registers: at most 16 KiB per sketch and a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def distinct_sketch(ids: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of the non-null ids."""
    return hll_sketch_agg(ids, DISTINCT_SKETCH_BITS)


def estimate_merged_distinct(sketches: ColumnOrName) -> Column:
    """Merge a group's sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))

"""A compact pushdown predicate that lets a scan skip the gaps between any number of keys.

The keys of a batch tend to cluster: most are recent, with a few much older outliers. A min/max filter then spans
the whole table. Excluding the widest gaps between adjacent keys restores data skipping, because Parquet skips
every file, row group and page whose values all lie in one gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from deedworks.functions.expressions import project
from deedworks.operators.ordering import sort_into_slices

# With many more gaps, the filter's generated code would be too long for the JVM to compile.
MAX_GAPS = 31

# String distance treats each character as one digit of a decimal fraction, which is exact for numbered codes.
_MAX_DIGITS = 32
_DIGIT_TEMPLATE = f"ascii(substr(rpad(string({{}}), {_MAX_DIGITS}, '0'), place, 1))"
_DIGIT_DIFF_EXPR = f"greatest(-9, least(9, {_DIGIT_TEMPLATE.format('later')} - {_DIGIT_TEMPLATE.format('earlier')}))"
_TEXT_WIDTH_EXPR = f"aggregate(sequence(1, {_MAX_DIGITS}), 0D, (width, place) -> width + {_DIGIT_DIFF_EXPR} * pow(10, -place))"
_NUMERIC_WIDTH_EXPR = "double(later) - double(earlier)"


def widest_gaps(keys: DataFrame, count: int = MAX_GAPS) -> list[tuple]:
    """Return the ``count`` pairs of adjacent values in single-column ``keys`` that are furthest apart, sorted."""
    (field,) = keys.schema
    distinct_keys = project(keys.dropna().distinct(), series="0", later=field.name)
    adjacent_pairs = (
        sort_into_slices(distinct_keys, ["series"], ["later"])
        .with_earlier_max(earlier="later")
        .result()
        .dropna()
    )
    width = F.expr(
        _NUMERIC_WIDTH_EXPR
        if isinstance(field.dataType, NumericType)
        else _TEXT_WIDTH_EXPR
    )
    widest = (
        adjacent_pairs.orderBy(width.desc(), "later")
        .limit(count)
        .select("earlier", "later")
    )
    return sorted(map(tuple, widest.collect()))


def is_outside_gaps(value: Column, gaps: Sequence[tuple]) -> Column:
    """Build a binary search predicate that is true unless ``value`` lies strictly within one of the sorted ``gaps``."""
    if not gaps:
        return F.lit(True)
    mid = len(gaps) // 2
    lower, upper = gaps[mid]
    return (value <= lower) & is_outside_gaps(value, gaps[:mid]) | (
        value >= upper
    ) & is_outside_gaps(value, gaps[mid + 1 :])

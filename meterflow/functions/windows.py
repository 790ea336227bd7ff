"""Window aggregates that are not built into Spark."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, floor, get, sort_array


def moving_median(col_name: str, window_spec: WindowSpec) -> Column:
    """Return the exact median of the non-null values in a small sliding window, or null if there are none."""
    values = sort_array(collect_list(col_name).over(window_spec))
    count = F.count(col_name).over(window_spec)
    lower, upper = (get(values, floor(n / 2).cast("int")) for n in (count - 1, count))
    return (lower + upper) / 2

"""Exact arithmetic for energy and monetary amounts.

Energy is summed as integer watt-hours, which is exact and about twice as fast as summing decimals. Money uses
decimals, so ties and thresholds are evaluated exactly and totals do not depend on row order.
Both are cast to double only in the final output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

KWH_TYPE = "decimal(19,3)"
RATE_TYPE = "decimal(10,6)"
MONEY_TYPE = "decimal(30,15)"
DAYS_TYPE = "decimal(25,18)"


def kwh_to_wh(kwh_expr: str) -> Column:
    """Convert a SQL expression in kWh to integer Wh. A double has enough precision for a 12-digit reading."""
    return expr(f"bigint(rint(double({kwh_expr}) * 1000))")


def wh_to_kwh(wh_expr: str) -> Column:
    """Convert a SQL expression in integer Wh to decimal kWh."""
    return expr(f"CAST(({wh_expr}) * 0.001BD AS {KWH_TYPE})")


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({col_name}) AS {col_name}") for col_name in col_names]


def apply_discount(charge: Column) -> Column:
    """Apply the row's ``discount`` to a charge without losing precision."""
    return charge.cast(MONEY_TYPE) * (1 - col("discount"))


def percentage(part_col: str, total_col: str) -> Column:
    """Return ``part_col`` as a percentage of ``total_col``, or null if the total is zero."""
    return expr(f"try_divide(100 * double({part_col}), double({total_col}))")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    fields = (
        StructField(f.name, DoubleType()) if isinstance(f.dataType, DecimalType) else f
        for f in df.schema
    )
    return df.to(StructType(list(fields)))

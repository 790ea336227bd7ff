"""Plan comparison and selection. Usage is always aggregated per meter before the cross join with rate cards."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    rank,
    struct,
    when,
)

from meterflow.functions.amounts import MONEY_TYPE, apply_discount
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import billing, pricing
from meterflow.operators.tariffs import cross_join_rate_cards
from meterflow.storage import checkpoint

# Whole-day charges have 13 decimal places. Comparing at that scale also preserves ties for fractional days, such as thirds.
_COST_COMPARISON_TYPE = "decimal(30,13)"


def _discounted_cost() -> Column:
    return apply_discount(col("total_charge")).cast(_COST_COMPARISON_TYPE)


def compare_tariffs(
    usage: DataFrame, rates: DataFrame, meters: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Quote each period that has readings against every rate card, with ``cost_rank`` 1 for the cheapest.

    Projection scales all of a period's quotes by the same factor, so ranking by exact discounted charge also ranks
    the estimated bills. ``is_current`` flags the meter's current plan.
    """
    period_keys = [name for name in ("meter_id", "period_id") if name in usage.columns]
    current_plans = meters.select("meter_id", col("plan_id").alias("current_plan_id"))
    quotes = cross_join_rate_cards(
        usage.filter(col("dates") > 0).join(current_plans, "meter_id", "left"), rates
    )
    return billing.estimate_bills(quotes, zone).withColumns(
        {
            "cost_rank": rank().over(
                Window.partitionBy(*period_keys).orderBy(_discounted_cost())
            ),
            "is_current": col("plan_id").eqNullSafe(col("current_plan_id")),
        }
    )


def compute_best_plan_savings(quotes: DataFrame) -> DataFrame:
    """Return the cheapest plan and saving over one period for each meter on a valid plan. Ties keep the current plan."""
    current_quote = struct("plan_id", "estimated_bill", "cost_rank")
    sort_key = struct(
        "cost_rank",
        (~col("is_current")).alias("is_switch"),
        "plan_id",
        "estimated_bill",
    )
    return (
        quotes.groupBy("meter_id")
        .agg(
            F.max(when(col("is_current"), current_quote)).alias("own"),
            F.min(sort_key).alias("best"),
        )
        .filter(isnotnull("own"))
        .select(
            "meter_id",
            col("own.plan_id").alias("current_plan_id"),
            col("own.estimated_bill").alias("current_bill"),
            col("own.cost_rank").alias("current_rank"),
            col("best.plan_id").alias("best_plan_id"),
            col("best.estimated_bill").alias("best_bill"),
        )
        .withColumn(
            "saving", greatest(col("current_bill") - col("best_bill"), lit(0.0))
        )
    )


def compute_load_shift_savings(
    daily_band_usage: DataFrame,
    meter_rates: DataFrame,
    rates: DataFrame,
    shift_fraction: Decimal,
) -> DataFrame:
    """Compute each priced meter's cost before and after moving ``shift_fraction`` of its peak usage to the night band.

    The shifted usage is also quoted against every other rate card to find the cheapest plan after the shift.
    """
    current_plans = meter_rates.select("meter_id", col("plan_id").alias("own_plan_id"))
    usage = pricing.sum_band_usage(daily_band_usage, "meter_id").join(
        current_plans, "meter_id"
    )
    shifted_kwh = greatest("peak_kwh", lit(0)) * lit(shift_fraction).cast(
        "decimal(5,4)"
    )
    charge_delta = (col("shifted_kwh") * (col("night_rate") - col("peak_rate"))).cast(
        MONEY_TYPE
    )
    is_current_plan = col("plan_id") == col("own_plan_id")
    return (
        pricing.add_charges(cross_join_rate_cards(usage, rates))
        .withColumn("shifted_kwh", shifted_kwh)
        .withColumns(
            {
                "before": _discounted_cost(),
                "after": apply_discount(col("total_charge") + charge_delta),
            }
        )
        .groupBy("meter_id", "own_plan_id", "shifted_kwh")
        .agg(
            F.max(when(is_current_plan, col("before"))).alias("cost_before"),
            F.max(when(is_current_plan, col("after"))).alias("cost_after"),
            F.min(struct("after", "plan_id")).alias("best"),
        )
        .select(
            "meter_id",
            col("own_plan_id").alias("plan_id"),
            "shifted_kwh",
            "cost_before",
            "cost_after",
            col("best.plan_id").alias("best_plan_id"),
            col("best.after").alias("best_cost"),
        )
    )


def build_plan_shortlist(
    daily_band_usage: DataFrame, rates: DataFrame, max_plans: int = 5
) -> DataFrame:
    """Greedily select up to ``max_plans`` plans to minimize total cost when each meter takes its cheapest selected plan.

    Quotes are computed once and stored as one row per meter. Each iteration runs one aggregation over those rows and
    collects only the selected plan to the driver.
    """
    quotes = pricing.add_charges(
        cross_join_rate_cards(
            pricing.sum_band_usage(daily_band_usage, "meter_id"), rates
        )
    )
    quote = struct("plan_id", _discounted_cost().alias("cost"))
    meter_quotes = checkpoint(
        quotes.groupBy("meter_id").agg(collect_list(quote).alias("quotes"))
    )
    plans = checkpoint(rates.select("plan_id"))
    selected: list[Row] = []
    while len(selected) < max_plans and (
        next_plan := _select_next_plan(
            meter_quotes, plans, [row.plan_id for row in selected]
        )
    ):
        selected.append(next_plan)
    schema = "pick_no int, plan_id string, total_cost double, meters_moved bigint"
    return rates.sparkSession.createDataFrame(selected, schema)


def _select_next_plan(
    meter_quotes: DataFrame, plans: DataFrame, selected_ids: list[str]
) -> Row | None:
    """Return the unselected plan that minimizes total cost. All ``plans`` are candidates, even if there are no meters."""
    min_selected_cost = array_min(
        F.filter("quotes", lambda quote: quote["plan_id"].isin(selected_ids))["cost"]
    )
    return (
        meter_quotes.withColumn("lowest", min_selected_cost)
        .select("lowest", inline("quotes"))
        .unionByName(plans, allowMissingColumns=True)
        .filter(~col("plan_id").isin(selected_ids))
        .groupBy("plan_id")
        .agg(
            expr("coalesce(sum(least(cost, lowest)), 0) AS total_cost"),
            expr(
                "count(cost) FILTER (WHERE lowest IS NULL OR cost < lowest) AS meters_moved"
            ),
        )
        .orderBy("total_cost", "plan_id")
        .select(
            lit(len(selected_ids) + 1),
            "plan_id",
            col("total_cost").cast("double"),
            "meters_moved",
        )
        .first()
    )

"""Forecast a year of monthly spending per expense group across all sources.

The model is multiplicative: level * seasonality * growth. Postings are aggregated by month first, so the model
is fitted on twelve rows per group and year.

- Outliers are clipped, since a single large purchase is a poor predictor of next year's spending.
- Each group's seasonal index is shrunk toward the pooled index of all groups. Noisier groups are shrunk more.
- Growth is the median yearly growth of all groups, damped by half. A single change is not treated as a trend.
- The level is a growth-adjusted, exponentially weighted average of past years, with each year weighted
  half as much as the next. If the latest year deviates from it by more than noise explains, the deviation
  is treated as a level shift and the estimate moves toward the latest year.
"""

from statistics import median

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import (
    account_group,
    all_not_null,
    in_home_currency,
    is_payment,
)
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import TOTAL

MIN_ACTIVE_MONTHS = 12

_SPIKE_FACTOR = 2.0
_YEARLY_DECAY = 0.5
_GROWTH_DAMPING = 0.5
_GROWTH_RANGE = (0.5, 1.5)
# Deviations within this many standard errors are treated as noise.
_SHIFT_ERRORS = 3.0


def expense_forecast(content: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` from earlier years, alongside actual and prior-year spending."""
    payments = content.filter(
        is_payment() & in_home_currency() & all_not_null("ledger_date")
    )
    by_month = payments.groupBy(
        account_group().alias("expense_group"),
        F.year("ledger_date").alias("year"),
        F.month("ledger_date").alias("month"),
    )
    spending = materialize(by_month.agg(F.sum("ledger_amount").alias("spent")))

    forecasts = _predict(
        materialize(
            _build_monthly_history(spending.filter(F.col("year") < year), year - 1)
        ),
        year,
    )
    for col_name, booking_year in (("actual", year), ("year_before", year - 1)):
        actuals = spending.filter(F.col("year") == booking_year).select(
            "expense_group", "month", F.col("spent").alias(col_name)
        )
        forecasts = forecasts.join(actuals, ["expense_group", "month"], "left")
    return forecasts.select(
        "expense_group",
        F.make_date(F.lit(year), "month", F.lit(1)).alias("ledger_month"),
        zero_if_null("actual").cast(TOTAL).alias("actual"),
        zero_if_null("year_before").cast(TOTAL).alias("year_before"),
        "forecast",
    )


def _expense_group_window(*extra_cols: str) -> WindowSpec:
    return Window.partitionBy("expense_group", *extra_cols)


def _build_monthly_history(spending: DataFrame, last_year: int) -> DataFrame:
    """Build a gap-filled monthly series from each group's first year, with ``clipped`` spend and yearly mean ``level``."""
    group_stats = spending.groupBy("expense_group").agg(
        F.min("year").alias("since"), F.count("*").alias("active")
    )
    month_spine = (
        group_stats.filter(F.col("active") >= MIN_ACTIVE_MONTHS)
        .withColumn("year", F.explode(F.sequence("since", F.lit(last_year))))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    gap_filled = month_spine.join(
        spending, ["expense_group", "year", "month"], "left"
    ).repartition("expense_group")
    spend = zero_if_null("spent").cast("double")
    baseline = F.greatest(
        F.median(spend).over(_expense_group_window("year")),
        F.median(spend).over(_expense_group_window("month")),
    )
    clipped = gap_filled.select(
        "expense_group",
        "year",
        "month",
        F.least(spend, baseline * _SPIKE_FACTOR).alias("clipped"),
    )
    return clipped.withColumn(
        "level", F.avg("clipped").over(_expense_group_window("year"))
    )


def _estimate_yearly_growth(history: DataFrame) -> float:
    """Estimate the median year-over-year growth factor, using only groups present in both years of each pair."""
    levels = history.filter("month = 1").withColumn(
        "earlier", F.lag("level").over(_expense_group_window().orderBy("year"))
    )
    ratio = F.try_divide(F.sum("level"), F.sum("earlier")).alias("ratio")
    yearly_ratios = levels.filter(all_not_null("earlier")).groupBy("year").agg(ratio)
    observed_ratios = [
        row.ratio for row in yearly_ratios.filter(all_not_null("ratio")).collect()
    ]
    growth = median(observed_ratios + [1.0] * (3 - len(observed_ratios)))
    return min(max(growth, _GROWTH_RANGE[0]), _GROWTH_RANGE[1])


def _predict(history: DataFrame, year: int) -> DataFrame:
    """Compute the ``forecast`` for each expense group and month."""
    pooled_index = F.coalesce(
        F.try_divide(F.sum("clipped"), F.sum("level")), F.lit(1.0)
    )
    pooled_seasonality = history.groupBy("month").agg(pooled_index.alias("pooled"))
    group_index = F.try_divide(
        F.sum("clipped").over(_expense_group_window("month")),
        F.sum("level").over(_expense_group_window("month")),
    )
    df = (
        lookup_join(history, pooled_seasonality, ["month"])
        .repartition("expense_group")
        .withColumn("own", F.coalesce(group_index, "pooled"))
    )

    # James-Stein shrinkage: compare the variance of the group's seasonal index with its distance from the pooled index.
    residual = F.try_divide(
        F.col("clipped") - F.col("level") * F.col("own"),
        F.avg("level").over(_expense_group_window()),
    )
    df = df.withColumn("residual", residual)
    index_variance = F.try_divide(
        F.avg(F.col("residual") ** 2).over(_expense_group_window()),
        F.count("*").over(_expense_group_window()) / 12 - 1,
    )
    mean_squared_diff = F.avg((F.col("own") - F.col("pooled")) ** 2).over(
        _expense_group_window()
    )
    group_weight = F.greatest(
        1 - F.try_divide(index_variance, mean_squared_diff), F.lit(0.0)
    )
    df = df.withColumn(
        "season", F.col("pooled") + group_weight * (F.col("own") - F.col("pooled"))
    )

    growth = _estimate_yearly_growth(history)
    age = year - 1 - F.col("year")
    level = F.sum(F.col("level") * F.pow(growth * _YEARLY_DECAY, age)) / F.sum(
        F.pow(_YEARLY_DECAY, age)
    )
    shift = F.max_by("level", "year") - level
    level_variance = F.avg(F.col("residual") ** 2) * F.avg("level") ** 2 / 12
    level += shift * F.greatest(
        1 - F.try_divide(_SHIFT_ERRORS**2 * level_variance, shift**2), F.lit(0.0)
    )
    forecast = level * growth**_GROWTH_DAMPING * F.max("season")
    return df.groupBy("expense_group", "month").agg(
        F.round(forecast, 2).alias("forecast")
    )

"""Entry points for the models, fitted on the warehouse or table directory at ``location``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.models import alignment, forecast, segments, suggestion
from tallyhouse.sources.tables import open_tables

TRAINING_END = date(2024, 1, 1)
FORECAST_YEAR = 2023


def account_suggestion(
    spark: SparkSession, location: str, train_before: date = TRAINING_END
) -> DataFrame:
    """Suggest an expense group for each recent or uncategorized expense, alongside its booked group."""
    return suggestion.account_suggestion(
        open_tables(spark, location).content, train_before
    )


def expense_forecast(
    spark: SparkSession, location: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast a year's spending by month and expense group, with actuals for comparison."""
    return forecast.expense_forecast(open_tables(spark, location).content, year)


def source_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster sources into up to six segments with similar spending patterns."""
    return segments.source_segments(open_tables(spark, location).content)


def chart_alignment(spark: SparkSession, location: str) -> DataFrame:
    """Map each source's accounts to a standard chart of accounts for consolidation."""
    return alignment.chart_alignment(open_tables(spark, location).content)

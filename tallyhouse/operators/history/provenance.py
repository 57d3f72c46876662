"""Load provenance, booking lag and source freshness."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import latest_version_columns
from tallyhouse.functions.digests import content_digest
from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import all_not_null, is_live
from tallyhouse.functions.times import parse_load_date, utc_date
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import POSTING_KEY


def version_provenance(versions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per version found in either table, with its metadata pivoted into columns."""

    def get_metadata_value(label: str) -> Column:
        return F.max(F.when(F.col("metadata_label") == label, F.col("metadata_value")))

    combined = metadata.unionByName(versions, allowMissingColumns=True)
    return combined.groupBy("ledger_version").agg(
        F.max("created_on").alias("created_on"),
        parse_load_date(get_metadata_value("load date")).alias("loaded_at"),
        get_metadata_value("hostname").alias("hostname"),
        get_metadata_value("user").alias("username"),
        get_metadata_value("filename").alias("filename"),
        get_metadata_value("label").alias("load_label"),
    )


def posting_provenance(
    versions: DataFrame, metadata: DataFrame, content: DataFrame
) -> DataFrame:
    """Enrich each live posting with any available metadata from the load that wrote it."""
    loads = version_provenance(versions, metadata).withColumnRenamed(
        "ledger_version", "version_from"
    )
    enriched = lookup_join(content.filter(is_live()), loads, ["version_from"], "left")
    return enriched.select(
        *POSTING_KEY, "ledger_account", "ledger_amount", *loads.columns[1:]
    )


def booking_lag(versions: DataFrame, content: DataFrame) -> DataFrame:
    """Return exact percentiles of the lag in days between a posting's date and its first load, per source.

    Percentiles are computed from a histogram with one-day bins, which stays small regardless of source size.
    """
    loads = versions.select(
        F.col("ledger_version").alias("version_from"),
        utc_date("created_on").alias("loaded"),
    )
    postings = lookup_join(
        content.filter(all_not_null("ledger_date")), loads, ["version_from"]
    )
    lags = postings.groupBy("source_id", content_digest()).agg(
        F.min(F.datediff("loaded", "ledger_date")).alias("lag")
    )

    source_window = Window.partitionBy("source_id")
    histogram = lags.groupBy("source_id", "lag").count()
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(source_window.orderBy("lag")),
            "contents": F.sum("count").over(source_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("contents") * percent, F.col("lag"))
        )

    return ranked.groupBy("source_id", "contents").agg(
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("lag").alias("max_days"),
        zero_if_null(F.sum(F.when(F.col("lag") < 0, F.col("count")))).alias(
            "post_dated"
        ),
    )


def source_freshness(
    sources: DataFrame, versions: DataFrame, requests: DataFrame, today: date
) -> DataFrame:
    """Return each source's latest version, longest gap between versions and number of pending loads."""
    latest_columns = latest_version_columns()
    daily_loads = versions.groupBy(
        "source_id", utc_date("created_on").alias("day")
    ).agg(F.count("*").alias("made"), *latest_columns)
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("source_id").orderBy("day"))
    )
    load_stats = (
        daily_loads.withColumn(
            "gap", F.coalesce(gap_days, F.when(F.col("made") > 1, 0))
        )
        .groupBy("source_id")
        .agg(
            F.sum("made").alias("versions"),
            F.max("gap").alias("longest_gap_days"),
            *latest_columns
        )
    )
    pending_loads = requests.groupBy("ledger_label").agg(
        F.count_distinct("load_id").alias("waiting_loads")
    )
    status = sources.join(load_stats, "source_id", "left").join(
        pending_loads, "ledger_label", "left"
    )
    return status.select(
        "source_id",
        "ledger_label",
        zero_if_null("versions").alias("versions"),
        F.col("ledger_version").alias("latest_version"),
        F.col("created_on").alias("last_loaded"),
        F.datediff(F.lit(today), utc_date("created_on")).alias("days_idle"),
        "longest_gap_days",
        zero_if_null("waiting_loads").alias("waiting_loads"),
    )

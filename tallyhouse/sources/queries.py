"""Queries that read, validate and export the input tables at ``location``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources import register, staged, text_files
from tallyhouse.sources.tables import open_tables


def register_csv_scan(spark: SparkSession, location: str) -> DataFrame:
    """Write the CSV exports to files and parse their records in order, flagging malformed ones."""
    inbox = scratch_folder(spark, "exports")
    exports = open_tables(spark, location)["export_files"]
    text_files.write_text_files(exports, "csv_text", inbox, "csv")
    return register.parse_register(text_files.read_inbox(inbox, "csv", exports).lines)


def register_csv_write(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Export each source's live postings as register CSV and read the records back."""
    target = target or f"{scratch_folder(spark, 'registers')}/export"
    register.write_registers(open_tables(spark, location).content, target)
    return register.read_registers(spark, target)


def export_file_profile(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each CSV request's file has arrived, along with its line count and size in bytes."""
    tables = open_tables(spark, location)
    sizes = text_files.measure_texts(tables["export_files"], "csv_text")
    found = F.col("file_bytes").isNotNull().alias("found")
    csv_requests = staged.filter_requests_by_kind(tables.requests, "csv").join(
        sizes, "load_id", "left"
    )
    return csv_requests.select(
        "load_id", "ledger_label", "filename", found, "file_lines", "file_bytes"
    )


def typed_postings(spark: SparkSession, location: str) -> DataFrame:
    """Cast the staged rows to typed postings, excluding loads with any invalid value."""
    return staged.typed_postings(open_tables(spark, location)["register_rows"])


def register_rejects(
    spark: SparkSession, location: str, quarantine: str | None = None
) -> DataFrame:
    """Write the raw rows of failed loads to a new quarantine table and return the invalid values."""
    quarantine = quarantine or f"{scratch_folder(spark, 'rejects')}/quarantine"
    raw_df = open_tables(spark, location)["register_rows"]
    staged.get_failed_load_rows(raw_df).write.parquet(quarantine)
    return staged.find_invalid_values(
        spark.read.schema(raw_df.schema).parquet(quarantine)
    )

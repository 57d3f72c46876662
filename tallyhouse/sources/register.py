"""Read and write register files: headerless CSV with one eleven-field posting per line."""

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem
from tallyhouse.functions.postings import is_live
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import JOURNAL_ORDER, REGISTER_FIELDS, REGISTER_RECORD
from tallyhouse.session import defaults, shuffle_partitions
from tallyhouse.sources.staged import find_invalid_values
from tallyhouse.sources.text_files import (
    arrow_uri,
    line_number,
    compute_split_offsets,
    materialize_with_row_ids,
)

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_RECORD_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(REGISTER_FIELDS) - 1}}}\z"
)
# Lines never contain a line feed, so setting an option to one disables it. This prevents "" from being
# read as null, and a carriage return or NUL inside a field from being treated as a special character.
_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "\n",
    "lineSep": "\n",
    "charToEscapeQuoteEscaping": "\n",
}
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def parse_register(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into eleven string fields, which are null for ``malformed`` lines.

    Spark's CSV parser is permissive about invalid quoting, so lines are validated with a regex first.
    """
    flagged_df = lines.withColumn(
        "malformed", ~F.col("line").rlike(_VALID_RECORD_PATTERN)
    )
    # Prepend an empty field so that the parser does not strip a leading byte order mark.
    padded_line = F.when(~F.col("malformed"), F.concat(F.lit(","), "line"))
    parsed_df = flagged_df.withColumn(
        "record",
        F.from_csv(padded_line, f"pad STRING, {REGISTER_RECORD.toDDL()}", _CSV_OPTIONS),
    )
    return parsed_df.select(
        "load_id", F.col("line_no").alias("record_no"), "record.*", "malformed"
    ).drop("pad")


def find_register_errors(lines: DataFrame) -> DataFrame:
    """Return ``load_id``, ``line_no`` and ``problem`` for each malformed record and each invalid value."""
    records = parse_register(lines).withColumnRenamed("record_no", "row_pos")
    malformed_records = records.filter("malformed").select(
        "load_id", "row_pos", F.lit("malformed")
    )
    invalid_values = find_invalid_values(records.filter("NOT malformed")).select(
        "load_id", "row_pos", "field_name"
    )
    return malformed_records.union(invalid_values).toDF("load_id", "line_no", "problem")


def format_register_record() -> Column:
    """Format a posting as a register line, quoting every field and writing nulls as empty strings."""

    def escape_text(column_name: str) -> Column:
        return F.replace(
            F.regexp_replace(column_name, r"\r\n|\r|\n", r"\\n"),
            F.lit('"'),
            F.lit('""'),
        )

    fields = [
        F.col("ledger_line"),
        F.date_format("ledger_date", "yyyy/MM/dd"),
        escape_text("ledger_payee"),
        escape_text("ledger_account"),
        escape_text("ledger_commodity"),
        F.col("ledger_amount"),
        F.col("ledger_cleared"),
        F.col("ledger_virtual"),
        escape_text("ledger_note"),
        F.concat(F.lit("$"), F.col("ledger_cost").cast("string")),
        escape_text("ledger_code"),
    ]
    joined = F.array_join(
        F.array(*[field.cast("string") for field in fields]), '","', null_replacement=""
    )
    return F.concat(F.lit('"'), joined, F.lit('"'))


def write_registers(content: DataFrame, output_dir: str) -> None:
    """Export the live postings in journal order to ``source_id=<id>`` under ``output_dir``, which must not exist.

    Postings are range-partitioned, so a large source is written by multiple tasks. Reading its
    files in filename order preserves the record order.
    """
    sort_keys = ["source_id", *JOURNAL_ORDER]
    partitioned_df = content.filter(is_live()).repartitionByRange(
        shuffle_partitions(content.sparkSession), *sort_keys
    )
    records = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "source_id", format_register_record().alias("value")
    )
    fs = FileSystem(content.sparkSession, output_dir)
    target = fs.absolute(output_dir)
    if not target.startswith("file:") or fs.exists(target):
        records.write.partitionBy("source_id").text(output_dir)
        return
    temp_dir = fs.beside(target, f"_{uuid4().hex}")
    _write_to_mounted_folder(records, temp_dir)
    fs.create_text(f"{temp_dir}/_SUCCESS", "")
    fs.move(temp_dir, target)


def _write_to_mounted_folder(records: DataFrame, output_dir: str) -> None:
    """Write sorted records through Arrow's filesystem, using the same layout as Spark's text writer.

    On a mounted filesystem, Hadoop without its native library spawns three processes per source to set permissions.
    Each file is renamed to its final path only once complete, so retried or lost tasks are safe.
    """
    uri = arrow_uri(records.sparkSession, output_dir)
    max_records_per_file = int(
        records.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    max_remaining_rows = max_records_per_file - 1 if max_records_per_file > 0 else None

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), partition_id = (
            ArrowFileSystem.from_uri(uri),
            TaskContext.get().partitionId(),
        )
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for source_id, source_rows in groupby(rows, itemgetter(0)):
            partition_dir = f"{root}/source_id={'__HIVE_DEFAULT_PARTITION__' if source_id is None else source_id}"
            fs.create_dir(partition_dir)
            for file_index, first_row in enumerate(source_rows):
                temp_path = f"{partition_dir}/_{uuid4().hex}"
                with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
                    stream.writelines(
                        line
                        for _, line in chain(
                            [first_row], islice(source_rows, max_remaining_rows)
                        )
                    )
                fs.move(
                    temp_path,
                    f"{partition_dir}/part-{partition_id:05d}-register.c{file_index:03d}.txt",
                )
        yield from ()

    lines = records.select(
        "source_id", F.concat("value", F.lit("\n")).cast("binary").alias("line")
    )
    lines.mapInArrow(write_partition, "source_id long").count()


def read_registers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_registers` as ``source_id``, ``record_no`` and ``csv_line``."""

    def extract_metadata_number(field: str, prefix: str, suffix: str) -> Column:
        return F.substring_index(
            F.substring_index(f"_metadata.{field}", prefix, -1), suffix, 1
        ).cast("long")

    with defaults(spark, {_LISTING_PARALLELISM: str(shuffle_partitions(spark))}):
        raw_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    # Filenames encode the writer task's partition ID and the file's index within that task.
    partition_id = extract_metadata_number("file_name", "part-", "-")
    file_index = extract_metadata_number("file_name", ".c", ".")
    source_id = extract_metadata_number("file_path", "/source_id=", "/")
    split = F.array(partition_id, file_index, "_metadata.file_block_start").alias(
        "split"
    )
    lines = materialize_with_row_ids(
        raw_df.select(
            source_id.alias("source_id"), split, F.col("value").alias("csv_line")
        )
    )
    lines_with_offsets = lookup_join(
        lines, compute_split_offsets(lines, "source_id"), ["source_id", "split"]
    )
    return lines_with_offsets.select(
        "source_id", line_number().alias("record_no"), "csv_line"
    )

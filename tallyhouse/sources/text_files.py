"""Read and write text files. Lines have ``load_id``, a 1-based ``line_no``, and ``line`` without its LF or CRLF."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem, escape_glob
from tallyhouse.functions.money import zero_if_null
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.session import defaults

_BYTE_ORDER_MARK = "\ufeff"
# Spark's default open cost of 4 MB per file creates a task per few dozen small files, in downstream steps too.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "32k"}


@dataclass(frozen=True)
class TextFiles:
    """The lines of a set of files, plus per-file statistics: ``load_id``, ``file_lines`` and ``file_bytes``."""

    lines: DataFrame
    files: DataFrame


# Fetches the files for the given ``load_id`` values.
TextSource = Callable[[DataFrame], TextFiles]


def text_source_from_table(texts: DataFrame, text_column: str) -> TextSource:
    """Create a text source from a table that holds one whole file per row."""

    def fetch(loads: DataFrame) -> TextFiles:
        requested = lookup_join(
            texts, loads.select("load_id"), ["load_id"], "left_semi"
        )
        return TextFiles(
            split_and_repartition_texts(requested, text_column),
            measure_texts(requested, text_column),
        )

    return fetch


def split_and_repartition_texts(
    texts: DataFrame, text_column: str, keys: Sequence[str] = ("load_id",)
) -> DataFrame:
    """Split each row's text into numbered lines, and repartition them so that large files span multiple tasks."""
    return split_texts(texts, text_column, keys).repartition(
        *keys, F.expr("line_no div 1024")
    )


def split_texts(texts: DataFrame, text_column: str, keys: Sequence[str]) -> DataFrame:
    """Return the same rows as `split_and_repartition_texts`, without repartitioning."""
    split_df = texts.select(*keys, F.split(text_column, r"\r?\n").alias("pieces"))
    # Text after the last line terminator counts as a line only if it is non-empty.
    line_count = F.size("pieces") - (F.element_at("pieces", -1) == "").cast("int")
    lines = split_df.select(
        *keys, F.posexplode(F.slice("pieces", 1, line_count)).alias("index", "line")
    )
    return lines.select(
        *keys, (F.col("index") + 1).cast("long").alias("line_no"), "line"
    )


def measure_texts(texts: DataFrame, text_column: str) -> DataFrame:
    """Count the line feeds and UTF-8 bytes of each file in a table that holds one whole file per row."""
    size = F.octet_length(text_column).cast("long")
    line_feeds = size - F.octet_length(F.replace(text_column, F.lit("\n")))
    return texts.select(
        "load_id", line_feeds.alias("file_lines"), size.alias("file_bytes")
    )


def read_inbox(folder: str, extension: str, loads: DataFrame) -> TextFiles:
    """Read the ``<load_id>.<extension>`` files for the given loads from a folder. Other files are ignored."""
    load_ids = materialize(loads.select("load_id").distinct())
    load_id = F.regexp_extract(
        "_metadata.file_name", rf"^(-?[0-9]+)\.{extension}\z", 1
    ).try_cast("long")
    scan = loads.sparkSession.read.text(
        escape_glob(folder), lineSep="\n", pathGlobFilter=f"*.{extension}"
    )
    # Spark pushes this filter down to the file listing, so files from earlier loads are never opened.
    pruned = scan.filter(
        load_id.between(*load_ids.agg(F.min("load_id"), F.max("load_id")).first())
    )
    uri = arrow_uri(loads.sparkSession, folder)

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(uri)
        for batch in batches:
            infos = fs.get_file_info(
                [
                    f"{root}/{file_id}.{extension}"
                    for file_id in batch["load_id"].to_pylist()
                ]
            )
            yield batch.append_column(
                "file_bytes", pa.array([info.size for info in infos], pa.int64())
            ).drop_null()

    def get_sizes_except(scanned: DataFrame) -> DataFrame:
        return load_ids.join(scanned, "load_id", "left_anti").mapInArrow(
            add_file_sizes, "load_id long, file_bytes long"
        )

    return _number_lines(
        lookup_join(_add_row_ids(pruned, load_id), load_ids, ["load_id"], "left_semi"),
        get_sizes_except,
    )


def read_file(spark: SparkSession, path: str, load_id: int) -> TextFiles:
    """Read a single file, regardless of its name, as the input of a load."""
    id_col, size_col = (
        F.lit(value).cast("long")
        for value in (load_id, FileSystem(spark, path).size_of(path))
    )
    sizes = spark.range(1).select(id_col.alias("load_id"), size_col.alias("file_bytes"))
    raw_lines = _add_row_ids(spark.read.text(escape_glob(path), lineSep="\n"), id_col)
    return _number_lines(
        raw_lines, lambda scanned: sizes.join(scanned, "load_id", "left_anti")
    )


def materialize_with_row_ids(scan: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is consecutive within each file split, and materialize the scanned lines.

    Split sizes depend on the available cores, so a second scan could produce different splits and ids.
    """
    return _materialize_scan(scan.withColumn("row_id", F.monotonically_increasing_id()))


def _materialize_scan(scan: DataFrame) -> DataFrame:
    """Materialize scanned lines with a partition count based on data size rather than file count."""
    with defaults(scan.sparkSession, _SMALL_FILES_CONF):
        return materialize(scan)


def compute_split_offsets(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Compute the line offset of each ``key`` and ``split`` in the output of `materialize_with_row_ids`.

    Joining this small result back numbers the lines without a sort, even when a large file spans
    many tasks; see `line_number`.
    """
    splits = df.groupBy(key, "split").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("lines"), *extra_aggs
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.withColumn(
        "lines_before", zero_if_null(F.sum("lines").over(preceding_window))
    )


def line_number() -> Column:
    """Return the 1-based line number of a scanned line joined to the output of `compute_split_offsets`."""
    return F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1


def _add_row_ids(scan: DataFrame, load_id: Column) -> DataFrame:
    """Add file metadata and a ``row_id`` as in `materialize_with_row_ids`. Must be applied before any join."""
    return scan.select(
        load_id.alias("load_id"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def _number_lines(
    raw_lines: DataFrame, get_sizes_except: Callable[[DataFrame], DataFrame]
) -> TextFiles:
    """Number the lines. ``get_sizes_except`` returns ``file_bytes`` for existing files that yielded no lines."""
    scanned = _materialize_scan(raw_lines)
    line_bytes = F.sum(F.octet_length("line") + 1).alias("bytes")
    splits = compute_split_offsets(
        scanned, "load_id", line_bytes, F.max("size").alias("file_bytes")
    )
    file_window = Window.partitionBy("load_id")
    # The reader hides a BOM (+3 bytes) and a missing final line feed (-1), so infer both from the file size.
    size_diff = F.col("file_bytes") - F.sum("bytes").over(file_window)
    line_feeds = F.sum("lines").over(file_window) - size_diff.isin(-1, 2).cast("int")
    splits = materialize(
        splits.withColumns({"has_mark": size_diff.isin(2, 3), "file_lines": line_feeds})
    )

    ends_in_crlf = F.col("line").endswith("\r") & (
        F.col("line_no") <= F.col("file_lines")
    )
    text = F.when(ends_in_crlf, F.left("line", F.length("line") - 1)).otherwise(
        F.col("line")
    )
    bom = F.when(
        F.col("has_mark") & (F.col("line_no") == 1), _BYTE_ORDER_MARK
    ).otherwise("")
    numbered = lookup_join(scanned, splits, ["load_id", "split"]).withColumn(
        "line_no", line_number()
    )
    lines = numbered.select("load_id", "line_no", F.concat(bom, text).alias("line"))

    # A file yields no lines if it is empty or contains only a BOM.
    empty_files = materialize(get_sizes_except(splits))
    bom_lines = empty_files.filter("file_bytes > 0").select(
        "load_id", F.lit(1), F.lit(_BYTE_ORDER_MARK)
    )
    sizes = splits.select("load_id", "file_lines", "file_bytes").distinct()
    return TextFiles(
        lines.union(bom_lines),
        sizes.union(empty_files.select("load_id", F.lit(0), "file_bytes")),
    )


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to an Arrow file system URI."""
    return quote(
        FileSystem(spark, folder).absolute(folder).replace("s3a://", "s3://", 1),
        safe=":/@",
    )


def write_text_files(
    texts: DataFrame, text_column: str, folder: str, extension: str
) -> None:
    """Write each row's text, byte for byte, to ``<load_id>.<extension>`` in an existing folder.

    Spark's text writer would append a line terminator, so tasks write through Arrow's file systems. Each file
    is written to a temporary path and renamed when complete, so retried or failed tasks are safe.
    """
    uri = arrow_uri(texts.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = ArrowFileSystem.from_uri(uri)
        for batch in batches:
            for load_id, text in zip(*batch.columns):
                temp_path = f"{root}/_{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_py().encode())
                fs.move(temp_path, f"{root}/{load_id.as_py()}.{extension}")
            yield batch.select(["load_id"])

    texts.select("load_id", text_column).mapInArrow(
        write_batches, "load_id long"
    ).count()

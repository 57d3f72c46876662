"""Helpers for running the package's NumPy code in Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.filesystem import FileSystem
from tallyhouse.llm.documents import with_result_columns
from tallyhouse.plans.joins import unique_column_name
from tallyhouse.plans.scratch import scratch_folder

Columns = dict[str, np.ndarray | pa.Array | list]

_ARCHIVE_NAME = "tallyhouse-tasks.zip"
_ARCHIVE_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors, unless the application already has it as an archive."""
    package_dir = Path(__file__).parents[1]
    with _ARCHIVE_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
        FileSystem(spark, path).create_file(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Iterator[Columns]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``batch_fn`` receives one batch of each input as an Arrow array and yields the new columns for consecutive row
    ranges of that batch. The default input is ``text``, with invalid UTF-8 bytes replaced by U+FFFD.
    """
    distribute_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(columns, schema=pa.schema(arrow_type)).to_struct_array()
            for columns in batch_fn(*arrays)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(evaluate, output_schema).asNondeterministic()
    struct_col = unique_column_name(df, "annotation")
    annotated = df.withColumn(struct_col, udf(*(inputs or [F.make_valid_utf8("text")])))
    return with_result_columns(
        annotated, {name: F.col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array of struct lists, where list ``i`` holds elements ``offsets[i]:offsets[i + 1]``."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )

"""A Parquet table store with atomic multi-table commits.

Spark writes each change to a new directory. A numbered manifest, written last, lists the directories that
make up each table, and readers use the latest manifest. Partial writes from a failed run are therefore
never visible, and no file is ever overwritten or deleted. Only one writer is supported at a time.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.filesystem import FileSystem, escape_glob
from tallyhouse.session import run_concurrently

_MANIFESTS = "_manifests"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this transaction's changes are visible; retry it."""


@dataclass
class StoredTable:
    """A table's entry in the manifest."""

    schema: dict
    partition_by: list[str] = field(default_factory=list)
    # Directories relative to the store's location, so that the store can be relocated.
    folders: list[str] = field(default_factory=list)
    # External paths, which are read in place.
    borrowed: list[str] = field(default_factory=list)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[F.lit(None).alias(name) for name in schema.names])
        .limit(0)
        .to(schema)
    )


@dataclass
class Edition:
    """A snapshot of all tables as of one manifest, isolated from later commits."""

    spark: SparkSession
    location: str
    number: int
    tables: dict[str, StoredTable]
    # Progress markers for jobs that write to the store, such as a stream's last batch ID.
    marks: dict[str, int]

    def paths(self, name: str) -> list[str]:
        """Return the table's data paths, oldest first."""
        table = self.tables[name]
        return [
            *table.borrowed,
            *(f"{self.location}/{folder}" for folder in table.folders),
        ]

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self.tables[name].schema)

    def read(
        self, name: str, path_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the paths that match ``path_filter``."""
        table = self.tables[name]
        schema = self.schema(name)
        paths = [escape_glob(path) for path in filter(path_filter, self.paths(name))]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            # Spark's partition discovery supports only one root path at a time.
            return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
                *schema.names
            )
        return reader.parquet(*paths)


class WriteTransaction(Edition):
    """An uncommitted edition. It reads its own writes, which are invisible to other readers until commit."""

    def declare(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        external_paths: Sequence[str] = (),
    ) -> None:
        """Create a table if it does not exist, initially backed by the Parquet data at ``external_paths``."""
        entry = StoredTable(
            schema.toNullable().jsonValue(),
            list(partition_by),
            borrowed=list(external_paths),
        )
        self.tables.setdefault(name, entry)

    def append(self, **table_dfs: DataFrame) -> None:
        """Append rows to the named tables. A new table uses its DataFrame's schema."""
        for name, folder in self._write_all(table_dfs).items():
            self.tables[name].folders.append(folder)

    def replace(self, **table_dfs: DataFrame) -> None:
        """Overwrite the named tables. The new data may be derived from their current contents."""
        for name, folder in self._write_all(table_dfs).items():
            self.clear(name)
            self.tables[name].folders.append(folder)

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self.tables[name].folders, self.tables[name].borrowed = [], []

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a table's data files, relative to the store."""
        return f"{name}/{self.number:010d}-{uuid4().hex[:12]}"

    def _write_all(self, table_dfs: Mapping[str, DataFrame]) -> dict[str, str]:
        for name, df in table_dfs.items():
            self.declare(name, df.schema)
        return dict(
            zip(
                table_dfs,
                run_concurrently(
                    self.spark,
                    *[partial(self._write, *item) for item in table_dfs.items()],
                ),
            )
        )

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self.new_folder(name)
        writer = df.to(self.schema(name)).write.partitionBy(
            *self.tables[name].partition_by
        )
        writer.parquet(f"{self.location}/{folder}")
        return folder


class TableStore:
    """A table store rooted at ``location``, on any filesystem that Spark supports."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.absolute(location)

    def current(self) -> Edition:
        """Return the latest committed edition, or edition 0 with no tables if nothing has been committed."""
        latest_manifest_name = self._files.last_name(
            f"{self.location}/{_MANIFESTS}", ".json"
        )
        if latest_manifest_name is None:
            return Edition(self.spark, self.location, 0, {}, {})
        edition_number = int(latest_manifest_name.removesuffix(".json"))
        manifest = json.loads(self._files.read_text(self._manifest(edition_number)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Edition(
            self.spark, self.location, edition_number, tables, manifest["marks"]
        )

    @contextmanager
    def transaction(self) -> Iterator[WriteTransaction]:
        """Yield a transaction that commits on exit, unless the block raises or makes no changes."""
        base = self.current()
        old_manifest = _serialize_manifest(base)
        txn = WriteTransaction(
            self.spark, self.location, base.number + 1, base.tables, base.marks
        )
        yield txn
        if (new_manifest := _serialize_manifest(txn)) == old_manifest:
            return
        pending_path = f"{self.location}/{_MANIFESTS}/{uuid4().hex}.pending"
        self._files.create_text(pending_path, new_manifest)
        if not self._files.rename_if_absent(pending_path, self._manifest(txn.number)):
            raise ConcurrentWriteError(
                f"Edition {txn.number} of {self.location} exists already"
            )

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by overwrites and failed runs.

        Deletion is left to the store's owner, who knows when no active run or older reader still needs them.
        """
        tables = self.current().tables
        referenced = {folder for table in tables.values() for folder in table.folders}
        parents = {*tables, *(folder.rpartition("/")[0] for folder in referenced)}
        existing = {
            f"{parent}/{name}"
            for parent in parents
            for name in self._files.names_in(f"{self.location}/{parent}")
        }
        return sorted(
            f"{self.location}/{path}"
            for path in existing - referenced - parents
            if not path.endswith("/_SUCCESS")
        )

    def _manifest(self, edition_number: int) -> str:
        return f"{self.location}/{_MANIFESTS}/{edition_number:010d}.json"


def _serialize_manifest(edition: Edition) -> str:
    tables = {name: asdict(table) for name, table in edition.tables.items()}
    return json.dumps({"tables": tables, "marks": edition.marks})

"""Warehouse storage: base tables, stored reports and loader tables in a single table store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.schemas import BASE_TABLES, INPUT_TABLES, LOADER_TABLES, REPORT_TABLES
from tallyhouse.sources.store import StoredTable, TableStore, empty_table
from tallyhouse.sources.tables import Tables, open_tables
from tallyhouse.warehouse.postings import replace_tables

_HISTORY_IMPORTED = "history_taken_over"


class Warehouse(TableStore):
    """The warehouse at ``location``. Get an instance from `create`, `open` or `working_copy`."""

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        warehouse = cls(spark, location)
        with warehouse.transaction() as txn:
            schemas = BASE_TABLES | REPORT_TABLES
            txn.append(
                **{
                    name: empty_table(spark, schemas[name])
                    for name in schemas.keys() - txn.tables
                }
            )
            for name, schema in LOADER_TABLES.items():
                txn.declare(name, schema)
        return warehouse

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open an existing warehouse, raising `FileNotFoundError` if there is none."""
        warehouse = cls(spark, location)
        if "ledger_content" not in warehouse.current().tables:
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return warehouse

    @classmethod
    def working_copy(
        cls, spark: SparkSession, origin: str, location: str | None = None
    ) -> "Warehouse":
        """Create a shallow clone of the tables at ``origin`` without copying their data.

        The clone reads the origin's files in place and writes its own changes under ``location``, which
        defaults to a scratch folder. Files are immutable, so changes to the clone never affect the origin.
        """
        edition = open_tables(spark, origin).edition
        warehouse = cls(spark, location or scratch_folder(spark, "warehouse"))
        with warehouse.transaction() as txn:
            for name, table in edition.tables.items():
                txn.tables.setdefault(
                    name,
                    StoredTable(
                        table.schema, table.partition_by, [], edition.paths(name)
                    ),
                )
            for name, schema in (REPORT_TABLES | LOADER_TABLES).items():
                txn.declare(name, schema)
            txn.marks = edition.marks | txn.marks
        return warehouse

    def tables(self) -> Tables:
        """Return the current snapshot of the tables."""
        return Tables(self.current())

    def take_over(self, origin: Tables) -> None:
        """Import the five base tables of an existing history into a new warehouse. Repeated calls are no-ops."""
        with self.transaction() as txn:
            if _HISTORY_IMPORTED in txn.marks:
                return
            if not txn.read("ledger_sources").isEmpty():
                raise ValueError(
                    f"{self.location} has sources of its own, whose ids would clash"
                )
            replace_tables(
                txn,
                {name: origin[name] for name in BASE_TABLES}
                | {"ledger_content": origin.history},
            )
            txn.marks[_HISTORY_IMPORTED] = txn.number

    def set_org_units(self, org_units: DataFrame) -> None:
        """Store the list of organizations required by the fiscal-year and group reports."""
        with self.transaction() as txn:
            txn.declare("org_units", INPUT_TABLES["org_units"])
            txn.replace(org_units=org_units)

    def create_views(self, names: Iterable[str] = REPORT_TABLES) -> None:
        """Register the current snapshot of each named table as a temporary view for ``spark.sql``."""
        tables = self.tables()
        for name in names:
            tables[name].createOrReplaceTempView(name)

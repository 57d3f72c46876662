"""Read access to tables stored in a warehouse or a directory of Parquet files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem
from tallyhouse.schemas import ARCHIVE_TABLE, BASE_TABLES, INPUT_TABLES, LIVE_TABLE
from tallyhouse.sources.journals.includes import JournalFiles
from tallyhouse.sources.store import Edition, StoredTable, TableStore


class Tables:
    """A consistent view of the tables, accessed by name or through properties."""

    def __init__(self, edition: Edition) -> None:
        self.edition = edition

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.edition.tables:
            raise FileNotFoundError(f"{self.edition.location} has no table {name}")
        return (
            self._postings(F.lit(True), archived=False)
            if name == "ledger_content"
            else self.edition.read(name)
        )

    def _postings(self, predicate: Column, archived: bool) -> DataFrame:
        def filter_closed(df: DataFrame) -> DataFrame:
            # Making version_to non-nullable lets the optimizer prune these files from queries for live rows.
            closed_df = df.filter(predicate & F.col("version_to").isNotNull())
            return closed_df.withColumn(
                "version_to", F.coalesce("version_to", F.lit(0))
            )

        postings = self.edition.read("ledger_content")
        if LIVE_TABLE in self.edition.tables:
            live_df = self.edition.read(LIVE_TABLE).withColumn(
                "version_to", F.lit(None).cast("long")
            )
            postings = (
                live_df.filter(predicate)
                .to(postings.schema)
                .unionByName(filter_closed(postings))
            )
        else:
            postings = postings.filter(predicate)
        if archived and ARCHIVE_TABLE in self.edition.tables:
            postings = postings.unionByName(
                filter_closed(self[ARCHIVE_TABLE].drop("archive_year"))
            )
        return postings

    def touched_after(self, version: int) -> DataFrame:
        """Return postings opened or closed after ``version``, including archived ones. Older files are skipped."""
        return self._postings(
            (F.col("version_from") > version) | (F.col("version_to") > version),
            archived=True,
        )

    @property
    def sources(self) -> DataFrame:
        """One row per source ledger."""
        return self["ledger_sources"]

    @property
    def versions(self) -> DataFrame:
        """One row per load that changed a ledger."""
        return self["ledger_versions"]

    @property
    def metadata(self) -> DataFrame:
        """Provenance of each version, as key-value pairs."""
        return self["ledger_metadata"]

    @property
    def stats(self) -> DataFrame:
        """Statistics recorded for each version, as key-value pairs."""
        return self["ledger_stats"]

    @property
    def content(self) -> DataFrame:
        """Live postings, plus closed postings that have not been archived."""
        return self["ledger_content"]

    @property
    def history(self) -> DataFrame:
        """The full posting history, including the archive."""
        return self._postings(F.lit(True), archived=True)

    @property
    def requests(self) -> DataFrame:
        """Pending load requests. May contain duplicates."""
        return self["load_requests"]

    @property
    def journals(self) -> JournalFiles:
        """All pending journals and their paths. ``full_journals`` takes precedence for the same load."""
        columns = "load_id", F.col("filename").alias("file_path"), "journal_text"
        filenames = self.requests.select("load_id", "filename").distinct()
        fallback_journals = (
            self["journal_files"]
            .join(self["full_journals"], "load_id", "left_anti")
            .join(filenames, "load_id", "left")
        )
        main = (
            self["full_journals"]
            .select(*columns)
            .union(fallback_journals.select(*columns))
        )
        return JournalFiles(main, self["included_files"])


def open_tables(
    spark: SparkSession, location: str, optional_tables: Iterable[str] = ()
) -> Tables:
    """Open the warehouse at ``location``, falling back to ``<table>.parquet`` files if it has no manifest.

    Tables in ``optional_tables`` are treated as empty if their file is missing.
    """
    edition = TableStore(spark, location).current()
    if edition.number == 0:
        fs = FileSystem(spark, location)
        if not fs.exists(location):
            raise FileNotFoundError(f"There is nothing at {location}")
        edition.tables = {
            name: StoredTable(schema.jsonValue(), folders=[f"{name}.parquet"])
            for name, schema in (BASE_TABLES | INPUT_TABLES).items()
        }
        for name in optional_tables:
            if not fs.exists(f"{location}/{name}.parquet"):
                edition.tables[name].folders.clear()
    return Tables(edition)

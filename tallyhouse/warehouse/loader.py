"""Apply load requests to a warehouse.

A load is a full snapshot of one source's ledger. If it differs from the live postings, it creates a version
that closes removed postings and opens new ones. Any number of loads, for any number of sources, are
committed atomically, with the same result as applying them in ``load_id`` order.

Every request gets a row in ``load_log``. For rejected requests, the reason, errors and input are also stored in the
`refusals` tables. Only missing requests are reprocessed when resubmitted. The outcome is the first that applies:

==========  ==================================================================
superseded  a later load of the same label was accepted in an earlier run
missing     the input is absent or incomplete
invalid     the input failed validation
empty       the input has no postings, which would clear the ledger
unchanged   the snapshot matches the live postings
versioned   a new version was created
==========  ==================================================================
"""

import getpass
import logging
import socket
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import all_not_null
from tallyhouse.plans.groups import add_global_row_number
from tallyhouse.plans.joins import lookup_join, anti_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import LOAD_REQUESTS, POSTING_KEY
from tallyhouse.session import defaults, run_concurrently
from tallyhouse.sources.store import WriteTransaction
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse import records
from tallyhouse.warehouse.postings import (
    REPORTS_WRITTEN,
    upsert_postings,
    read_live_buckets,
)
from tallyhouse.warehouse.refresh import announce_reports, update_reports, write_reports
from tallyhouse.warehouse.refusals import refusal_rows
from tallyhouse.warehouse.snapshots import SnapshotReader, Snapshots, from_file
from tallyhouse.warehouse.storage import Warehouse
from tallyhouse.warehouse.versioning import count_changes, plan_changes

ACCEPTED_OUTCOMES = ("unchanged", "versioned")
POSTINGS_WRITTEN = "postings written"

# The JVM does not JIT-compile larger methods, so casts and regexes fused into one would be interpreted for every row.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_log = logging.getLogger(__name__)


def apply_loads(
    warehouse: Warehouse,
    requests: DataFrame,
    reader: SnapshotReader,
    *,
    refresh: bool = True,
    allow_empty: bool = False,
    progress: Callable[[str], None] = _log.info,
) -> DataFrame:
    """Apply the pending requests, and return the log rows for all given requests.

    With ``refresh``, the stored reports are updated atomically with the postings. With ``allow_empty``,
    a file without postings is accepted and closes all postings of its source. ``progress`` is called after
    each stage completes. An interrupted run is safe to retry.

    Raises a ValueError, and applies nothing, if a logged load id is resubmitted with a different label.
    """
    with defaults(warehouse.spark, _CODEGEN_CONF), warehouse.transaction() as txn:
        incremental_refresh = refresh and REPORTS_WRITTEN in txn.marks
        pending = _pending_requests(requests, txn.read("load_log"))
        if not pending.isEmpty():
            snapshots = reader(pending.filter("was_missing OR NOT superseded"))
            loads = materialize(_validate_inputs(pending, snapshots, allow_empty))
            progress("inputs checked")
            if not loads.isEmpty():
                _apply_batch(txn, loads, snapshots, incremental_refresh, progress)
        if refresh:
            if REPORTS_WRITTEN not in txn.marks:
                write_reports(txn)
            progress("reports written")
    if refresh:
        announce_reports(warehouse)
    return warehouse.tables()["load_log"].join(
        requests.select("load_id"), "load_id", "left_semi"
    )


def load_file(
    warehouse: Warehouse,
    label: str,
    path: str,
    input_kind: str = "journal",
    *,
    allow_empty: bool = False,
) -> Row:
    """Load one journal or register CSV as the snapshot for ``label``, using the current time and user.

    These load ids count down from -1, so they never collide with queued requests. They are also exempt from
    queue ordering: they neither supersede a request nor are superseded.
    """
    spark = warehouse.spark
    load_id = (
        min(warehouse.tables()["load_log"].agg(F.min("load_id")).first()[0] or 0, 0) - 1
    )
    values = (
        load_id,
        label,
        datetime.now(UTC),
        input_kind,
        path,
        socket.gethostname(),
        getpass.getuser(),
    )
    request = (
        spark.range(1)
        .select(*map(F.lit, values))
        .toDF(*LOAD_REQUESTS.names)
        .to(LOAD_REQUESTS)
    )
    reader = from_file(spark, path, input_kind, load_id)
    return apply_loads(warehouse, request, reader, allow_empty=allow_empty).first()


def register_sources(warehouse: Warehouse, requests: DataFrame) -> None:
    """Register a source for each new label in the requests, without waiting for its load."""
    with warehouse.transaction() as txn:
        if _register_labels(txn, requests, ["ledger_sources"]):
            txn.marks.pop(REPORTS_WRITTEN, None)


def _apply_batch(
    txn: WriteTransaction,
    loads: DataFrame,
    snapshots: Snapshots,
    incremental_refresh: bool,
    progress: Callable[[str], None],
) -> None:
    any_retried, any_rejected = loads.agg(
        F.bool_or("was_missing"), F.bool_or(all_not_null("refusal"))
    ).first()
    if any_retried:
        retried = loads.filter("was_missing").select("load_id")
        txn.replace(
            **{
                name: anti_join(txn.read(name), "load_id", retried)
                for name in ("load_log", "load_refusals")
            }
        )
    (changes, log), _ = run_concurrently(
        txn.spark,
        lambda: _plan_changes(txn, loads, snapshots.postings),
        lambda: txn.append(**(refusal_rows(loads, snapshots) if any_rejected else {})),
    )
    progress("changes planned")

    versioned = log.filter(all_not_null("ledger_version"))
    if versioned.isEmpty():
        txn.append(load_log=log)
        return
    opened, closed = _assign_versions(changes, versioned)
    upsert_postings(txn, _get_sources_for_loads(versioned, txn), opened, closed)
    progress(POSTINGS_WRITTEN)

    version_key = ["source_id", "ledger_version"]
    txn.append(
        ledger_versions=versioned.withColumnRenamed("requested_at", "created_on"),
        ledger_metadata=records.metadata_rows(versioned, version_key),
        ledger_stats=records.statistics_rows(versioned, version_key),
        load_log=log,
    )
    progress("versions written")
    if incremental_refresh:
        update_reports(txn, versioned, opened)


def _plan_changes(
    txn: WriteTransaction, loads: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register new labels, and return the changed postings and the load log rows."""
    tables = Tables(txn)
    accepted = loads.filter(~all_not_null("refusal"))
    changes = plan_changes(
        accepted,
        postings,
        tables.sources,
        read_live_buckets(txn, _get_sources_for_loads(accepted, txn)),
    )
    last_version = records.highest(tables.versions, "ledger_version")
    versions = add_global_row_number(
        count_changes(changes), ["load_id"], "ledger_version", last_version
    )
    # Orphaned rows still reference the id of their missing source, so a new source must not reuse it.
    _register_labels(
        txn, accepted, ["ledger_sources", "ledger_versions", "ledger_content"]
    )
    return changes, materialize(_build_log_rows(loads, versions, tables.sources))


def _get_sources_for_loads(loads: DataFrame, txn: WriteTransaction) -> DataFrame:
    """Return all sources matching the loads' labels. In a corrupted warehouse, a label may match several."""
    return txn.read("ledger_sources").join(
        loads.select("ledger_label").distinct(), "ledger_label"
    )


def _pending_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return new and previously missing requests, with ``was_missing`` and ``superseded`` flags."""
    latest = (
        log.filter(F.col("outcome").isin(*ACCEPTED_OUTCOMES))
        .groupBy("ledger_label")
        .agg(F.max("load_id").alias("newest"))
    )
    logged = log.select("load_id", F.struct("ledger_label", "outcome").alias("logged"))
    joined = (
        requests.select(*LOAD_REQUESTS.names)
        .dropDuplicates(["load_id"])
        .join(logged, "load_id", "left")
    )
    flags = {
        "was_missing": F.col("logged.outcome").eqNullSafe("missing"),
        "clashes": all_not_null("logged")
        & (F.col("logged.ledger_label") != F.col("ledger_label")),
    }
    candidates = joined.withColumns(flags).filter(
        "logged IS NULL OR was_missing OR clashes"
    )
    superseded = (
        (F.col("newest") > F.col("load_id")) & (F.col("load_id") >= 0)
    ).eqNullSafe(True)
    pending = materialize(
        lookup_join(candidates, latest, ["ledger_label"], "left").withColumn(
            "superseded", superseded
        )
    )
    if conflict := pending.filter("clashes").first():
        raise ValueError(
            f"Load {conflict.load_id} was for {conflict.logged.ledger_label}, not for {conflict.ledger_label}"
        )
    return pending.drop("logged", "clashes")


def _validate_inputs(
    pending: DataFrame, snapshots: Snapshots, allow_empty: bool
) -> DataFrame:
    """Add each request's totals and its ``refusal``, which is null if the load is accepted.

    Retried requests that are still missing are excluded because their outcome has not changed.
    """
    loads = pending.join(snapshots.inputs, "load_id", "left")
    loads = loads.join(records.snapshot_totals(snapshots.postings), "load_id", "left")
    is_loadable = all_not_null("row_count") | (
        F.lit(allow_empty) & F.col("refusal").eqNullSafe("empty")
    )
    refusal = F.when(F.col("superseded"), "superseded").when(
        ~is_loadable, F.coalesce("refusal", F.lit("missing"))
    )
    loads_to_log = loads.filter("NOT was_missing OR refusal IS NOT NULL")
    return loads_to_log.withColumn("refusal", refusal).fillna(
        0, ["row_count", "accounts"]
    )


def _register_labels(
    txn: WriteTransaction, requests: DataFrame, id_tables: Sequence[str]
) -> bool:
    """Add new labels as sources, with ids above the maximum in ``id_tables``. Return whether any were added."""
    new_labels = materialize(
        records.unknown_labels(txn.read("ledger_sources"), requests)
    )
    if new_labels.isEmpty():
        return False
    ids = reduce(
        DataFrame.union, [Tables(txn)[name].select("source_id") for name in id_tables]
    )
    txn.append(
        ledger_sources=add_global_row_number(
            new_labels, ["load_id"], "source_id", records.highest(ids, "source_id")
        )
    )
    return True


def _build_log_rows(
    loads: DataFrame, versions: DataFrame, sources: DataFrame
) -> DataFrame:
    source_ids = sources.groupBy("ledger_label").agg(
        F.min("source_id").alias("source_id")
    )
    log = lookup_join(loads, source_ids, ["ledger_label"], "left").join(
        versions, "load_id", "left"
    )
    counts = {
        name: F.when(~all_not_null("refusal"), zero_if_null(name))
        for name in ("moved_rows", "new_rows", "removed_rows")
    }
    return log.withColumns(counts).withColumns(
        {
            "unmodified_rows": F.col("row_count")
            - F.col("moved_rows")
            - F.col("new_rows"),
            "outcome": F.coalesce(
                "refusal",
                F.when(all_not_null("ledger_version"), "versioned"),
                F.lit("unchanged"),
            ),
        }
    )


def _assign_versions(
    changes: DataFrame, versioned: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the postings the loads open and the existing postings they close, as ``ledger_content`` rows."""
    closing_versions = versioned.select(
        F.col("load_id").alias("closed_by"), F.col("ledger_version").alias("version_to")
    )
    opening_versions = versioned.select(
        F.col("load_id").alias("opened_by"),
        "source_id",
        F.col("ledger_version").alias("version_from"),
    )
    with_version_to = lookup_join(changes, closing_versions, ["closed_by"], "left")
    opened = lookup_join(
        with_version_to.drop("source_id", "version_from"),
        opening_versions,
        ["opened_by"],
    )
    columns = *POSTING_KEY, "version_to", "content.*"
    return opened.select(*columns), with_version_to.filter(
        ~all_not_null("opened_by")
    ).select(*columns)

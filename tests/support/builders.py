"""Helpers for building test rows and reading and writing test tables."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import (
    BASE_TABLES,
    INPUT_TABLES,
    POSTING_COLUMNS,
    REGISTER_FIELDS,
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file. Tables that are not provided are written empty."""
    for name, schema in (BASE_TABLES | INPUT_TABLES).items():
        table = pa.Table.from_pylist(tables.pop(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def make_posting(
    source_id: int = 1,
    version_from: int = 1,
    version_to: int | None = None,
    **overrides,
) -> dict:
    """Build a ``ledger_content`` row. Overrides omit the ``ledger_`` prefix; the cost defaults to the amount."""
    defaults = {
        "line": 1,
        "entry": 1,
        "date": date(2024, 1, 15),
        "payee": "Corner Shop",
        "account": "Expenses:Office",
        "commodity": "$",
        "amount": "10.00",
        "cleared": True,
        "virtual": False,
        "note": "",
        "code": "",
    }
    values = (
        defaults | {"cost": overrides.get("amount", defaults["amount"])} | overrides
    )
    values |= {
        name: Decimal(values[name])
        for name in ("amount", "cost")
        if values[name] is not None
    }
    row = {
        column: values.pop(column.removeprefix("ledger_")) for column in POSTING_COLUMNS
    }
    assert not values, f"Unknown fields: {list(values)}"
    return {
        "source_id": source_id,
        "version_from": version_from,
        "version_to": version_to,
    } | row


def source(source_id: int, label: str | None = None) -> dict:
    """Build a ``ledger_sources`` row."""
    label = label or f"club-{source_id}"
    return {
        "source_id": source_id,
        "ledger_label": label,
        "first_loaded": datetime(2020, 1, 1, tzinfo=UTC),
    }


def make_version(
    version: int, source_id: int | None = 1, created_on: datetime | None = None
) -> dict:
    """Build a ``ledger_versions`` row."""
    created_on = created_on or datetime(2024, 2, 1, tzinfo=UTC)
    return {"ledger_version": version, "source_id": source_id, "created_on": created_on}


def make_request(
    load_id: int, label: str, input_kind: str = "staged", **overrides
) -> dict:
    """Build a ``load_requests`` row. The default username and hostname are synthetic."""
    return {
        "load_id": load_id,
        "ledger_label": label,
        "requested_at": datetime(2024, 10, 2, tzinfo=UTC),
        "input_kind": input_kind,
        "filename": f"/books/{label}.journal",
        "hostname": "desk.example",
        "username": "keeper",
    } | overrides


def make_staged_rows(load_id: int, postings: list[dict]) -> list[dict]:
    """Serialize postings as ``register_rows`` records, preserving their order."""

    def format_field(row: dict, field: str) -> str | None:
        value = row[field.replace("tx_", "ledger_")]
        return None if value is None else str(value)

    return [
        {"load_id": load_id, "row_pos": 3 * position}
        | {field: format_field(row, field) for field in REGISTER_FIELDS}
        for position, row in enumerate(postings, 1)
    ]

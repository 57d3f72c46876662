"""Schemas for the warehouse tables and load inputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)
BALANCE = DecimalType(34, 2)


def _column(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


_SOURCE_ID = _column(
    "source_id", LongType(), "The set of books that the row belongs to"
)
_LABEL = _column(
    "ledger_label", StringType(), "The name that the keeper chose for the books"
)
_VERSION = _column(
    "ledger_version", LongType(), "Version number, from one sequence for all sources"
)
_CREATED_ON = _column(
    "created_on", TimestampType(), "When the load that made the version was requested"
)
_MONTH = _column("ledger_month", DateType(), "First day of the accounting month")
_LOAD_ID = _column(
    "load_id", LongType(), "Identifies a load; loads apply in this order"
)

POSTING = StructType(
    [
        _column(
            "ledger_line", LongType(), "First journal line of the posting's transaction"
        ),
        _column(
            "ledger_entry",
            LongType(),
            "Place of the posting in the load that stored it",
        ),
        _column("ledger_date", DateType(), "Accounting date"),
        _column("ledger_payee", StringType(), "The other party"),
        _column(
            "ledger_account", StringType(), "Path of account names, joined by colons"
        ),
        _column("ledger_commodity", StringType(), "Currency or security"),
        _column(
            "ledger_amount", MONEY, "Quantity of the commodity; debits are positive"
        ),
        _column(
            "ledger_cleared",
            BooleanType(),
            "Whether a statement has confirmed the posting",
        ),
        _column(
            "ledger_virtual", BooleanType(), "Whether this is a budget or fund posting"
        ),
        _column("ledger_note", StringType(), "Free text"),
        _column(
            "ledger_cost",
            MONEY,
            "Value in the home currency, or the amount if no price is known",
        ),
        _column("ledger_code", StringType(), "Cheque or invoice number"),
    ]
)

POSTING_COLUMNS = POSTING.fieldNames()
# A posting's business columns, excluding its position in the journal.
CONTENT_COLUMNS = POSTING_COLUMNS[2:]
POSTING_KEY = ["source_id", "version_from", "ledger_line", "ledger_entry"]
# Unique sort key for the stored postings within a source.
JOURNAL_ORDER = ["ledger_line", "ledger_entry", "version_from"]
# The finest grain at which amounts can be summed into a balance.
SERIES_KEY = ["source_id", "ledger_account", "ledger_commodity"]

BASE_TABLES = {
    "ledger_sources": StructType(
        [
            _SOURCE_ID,
            _LABEL,
            _column("first_loaded", TimestampType(), "When the label was first seen"),
        ]
    ),
    "ledger_versions": StructType([_VERSION, _SOURCE_ID, _CREATED_ON]),
    "ledger_metadata": StructType(
        [
            _SOURCE_ID,
            _VERSION,
            _column(
                "metadata_label", StringType(), "Which fact about the load this is"
            ),
            _column("metadata_value", StringType(), "The fact, as text"),
        ]
    ),
    "ledger_stats": StructType(
        [
            _SOURCE_ID,
            _VERSION,
            _column("stats_label", StringType(), "Which figure about the load this is"),
            _column("stats_value", TOTAL, "The figure: a count or a sum of money"),
        ]
    ),
    "ledger_content": StructType(
        [
            _SOURCE_ID,
            _column("version_from", LongType(), "The version that opened the posting"),
            _column(
                "version_to",
                LongType(),
                "The version that closed it; null while it is live",
            ),
            *POSTING,
        ]
    ),
}

_CALENDAR = StructType(
    [
        _column("date", DateType(), "The day described"),
        _column("year", IntegerType(), "Calendar year"),
        _column("month", IntegerType(), "Month, from 1"),
        _column("monthname", StringType(), "English name of the month"),
        _column("day", IntegerType(), "Day of the month"),
        _column("dayofyear", IntegerType(), "Day of the year"),
        _column("weekdayname", StringType(), "English name of the weekday"),
        _column("calendarweek", IntegerType(), "ISO week"),
        _column("formatteddate", StringType(), "Like 02. 01. 2016"),
        _column("quartal", StringType(), "Like Q1"),
        _column("yearquartal", StringType(), "Like 2016/Q1"),
        _column("yearmonth", StringType(), "Like 2016/01"),
        _column("yearcalendarweek", StringType(), "ISO year and week, like 2015/53"),
        _column("weekend", StringType(), "Weekend or Weekday"),
        _column(
            "americanholiday",
            StringType(),
            "Holiday or No holiday in the United States",
        ),
        _column("austrianholiday", StringType(), "Holiday or No holiday in Austria"),
        _column("canadianholiday", StringType(), "Holiday or No holiday in Canada"),
        _column("period", StringType(), "Season of the business year"),
        _column("cwstart", DateType(), "Monday of the week"),
        _column("cwend", DateType(), "Sunday of the week"),
        _column("monthstart", DateType(), "First day of the month"),
        _column("monthend", DateType(), "Last day of the month"),
    ]
)

_MONTHLY_KEY = [_LABEL, _MONTH, POSTING["ledger_account"], POSTING["ledger_commodity"]]
_FLAGS = [POSTING["ledger_cleared"], POSTING["ledger_virtual"]]

REPORT_TABLES = {
    "latest_ledger": StructType([_LABEL, _CREATED_ON, _VERSION, *POSTING]),
    "date_dimension": _CALENDAR,
    "monthly_ledger_summary": StructType(
        [
            *_MONTHLY_KEY,
            _column("ledger_amount", TOTAL, "Sum of the month's amounts"),
            *_FLAGS,
        ]
    ),
    "monthly_ledger_balances": StructType(
        [
            *_MONTHLY_KEY,
            *_FLAGS,
            _column("ledger_balance", BALANCE, "The account's balance at month end"),
        ]
    ),
}

LOAD_REQUESTS = StructType(
    [
        _LOAD_ID,
        _LABEL,
        _column("requested_at", TimestampType(), "When the load was asked for"),
        _column("input_kind", StringType(), "journal, csv or staged"),
        _column("filename", StringType(), "The keeper's name for the file"),
        _column("hostname", StringType(), "The machine that the request came from"),
        _column("username", StringType(), "Who asked"),
    ]
)

_OUTCOME = _column(
    "outcome",
    StringType(),
    "superseded, missing, invalid, empty, unchanged or versioned",
)
_FAULT_LOCATION = [
    _column("fault_file", StringType(), "The file that holds the fault"),
    _column(
        "fault_position",
        LongType(),
        "Its line, its transaction's first line, or its row",
    ),
]

REFUSAL_TABLES = {
    "load_refusals": StructType(
        [
            *LOAD_REQUESTS,
            _OUTCOME,
            _column("reason", StringType(), "Why the load was refused"),
            *_FAULT_LOCATION,
        ]
    ),
    "load_faults": StructType(
        [
            _LOAD_ID,
            *_FAULT_LOCATION,
            _column("problem", StringType(), "The kind of fault"),
        ]
    ),
    "refused_inputs": StructType(
        [
            _LOAD_ID,
            _column(
                "file_path", StringType(), "Null for the file that the request names"
            ),
            _column(
                "line_no",
                LongType(),
                "The line or row; null if the text is a whole file",
            ),
            _column("text", StringType(), "What was sent; a staged row as JSON"),
        ]
    ),
}

# Internal loader tables, stored alongside the base tables.
LOADER_TABLES = REFUSAL_TABLES | {
    "load_log": StructType(
        [
            _LOAD_ID,
            _LABEL,
            LOAD_REQUESTS["requested_at"],
            _OUTCOME,
            _VERSION,
            _column("unmodified_rows", LongType(), "Postings found on their old line"),
            _column("moved_rows", LongType(), "Postings found on another line"),
            _column("new_rows", LongType(), "Postings that the books did not have"),
            _column(
                "removed_rows", LongType(), "Postings that the snapshot no longer has"
            ),
        ]
    ),
}

# Holds the live postings once a load or compaction has separated them from the closed ones.
LIVE_TABLE = "live_postings"
LIVE_POSTING = StructType(
    [field for field in BASE_TABLES["ledger_content"] if field.name != "version_to"]
)

# Old closed postings, with the ``ledger_content`` columns plus ``archive_year``. Created on first use.
ARCHIVE_TABLE = "ledger_archive"

# The fields of a register record, in file order. All are strings until cast.
REGISTER_FIELDS = [
    "tx_line",
    "tx_date",
    "tx_payee",
    "tx_account",
    "tx_commodity",
    "tx_amount",
    "tx_cleared",
    "tx_virtual",
    "tx_note",
    "tx_cost",
    "tx_code",
]
REGISTER_RECORD = StructType(
    [StructField(name, StringType()) for name in REGISTER_FIELDS]
)

# Completion marker written by the producer of a staged snapshot.
SNAPSHOT_SEAL = StructType(
    [
        _LOAD_ID,
        _column("row_count", LongType(), "How many distinct rows the snapshot has"),
    ]
)

_JOURNAL_TEXT = _column("journal_text", StringType(), "A whole journal file")

INPUT_TABLES = {
    "org_units": StructType(
        [
            _LABEL,
            _column(
                "parent_label", StringType(), "The organization above; null at the top"
            ),
            _column("year_end_month", IntegerType(), "Last month of the fiscal year"),
        ]
    ),
    "load_requests": LOAD_REQUESTS,
    "register_rows": StructType(
        [
            _LOAD_ID,
            _column("row_pos", LongType(), "Order of the row in its load"),
            *REGISTER_RECORD,
        ]
    ),
    "export_files": StructType(
        [_LOAD_ID, _column("csv_text", StringType(), "A whole register CSV file")]
    ),
    "journal_files": StructType([_LOAD_ID, _JOURNAL_TEXT]),
    "full_journals": StructType(
        [
            *(field for field in LOAD_REQUESTS if field.name != "input_kind"),
            _JOURNAL_TEXT,
        ]
    ),
    "included_files": StructType(
        [
            _LOAD_ID,
            _column(
                "file_path", StringType(), "The absolute path by which it is included"
            ),
            _JOURNAL_TEXT,
        ]
    ),
}

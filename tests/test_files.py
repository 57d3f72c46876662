"""Tests for text and register file I/O. File contents are synthetic, and some are deliberately malformed."""

from pathlib import Path
from random import Random

import pytest

from tallyhouse.schemas import REGISTER_FIELDS
from tallyhouse.sources import queries, register, text_files
from tallyhouse.sources.staged import cast_rows
from tests.support import parsers
from tests.support.builders import make_posting, make_staged_rows
from tests.support.compare import (
    assert_has_records,
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)

LONG_TEXT = "".join(f"{n}\r\n" for n in range(9000))
TEXTS = [
    "",
    "\n",
    "a",
    "a\r",
    "a\r\n\r\n",
    "é\rb\n\nc",
    "\ufeffa\n",
    "\ufeffa",
    "\ufeff",
    LONG_TEXT,
]


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")


def test_text_files_preserve_bytes_lines_and_order_across_splits(
    spark, tmp_path, small_splits
):
    texts_df = spark.createDataFrame(
        list(enumerate(TEXTS)), "load_id long, text string"
    )
    inbox = tmp_path / "in box"
    inbox.mkdir()
    (inbox / "notes.csv").write_text("not a load")
    text_files.write_text_files(texts_df, "text", str(inbox), "csv")
    assert [
        (inbox / f"{n}.csv").read_bytes().decode() for n in range(len(TEXTS))
    ] == TEXTS

    expected_lines = [
        (n, *line)
        for n, text in enumerate(TEXTS)
        for line in enumerate(parsers.file_lines(text), 1)
    ]
    expected_sizes = [
        (n, text.count("\n"), len(text.encode())) for n, text in enumerate(TEXTS)
    ]
    files = text_files.read_inbox(str(inbox), "csv", spark.range(99).toDF("load_id"))
    assert_same_rows(collect_rows(files.lines), expected_lines)
    assert_same_rows(collect_rows(files.files), expected_sizes)
    assert_same_rows(
        collect_rows(text_files.split_and_repartition_texts(texts_df, "text")),
        expected_lines,
    )
    assert_same_rows(
        collect_rows(text_files.measure_texts(texts_df, "text")), expected_sizes
    )


def test_read_inbox_skips_files_from_earlier_loads(spark, tmp_path):
    for load_id in range(1, 5):
        (tmp_path / f"{load_id}.csv").write_text("line")
    # Corrupt the checksum so that any read of this file fails.
    (tmp_path / ".1.csv.crc").write_bytes(b"crc\0\0\0\2\0fake")
    files = text_files.read_inbox(
        str(tmp_path), "csv", spark.range(2, 7, 2).toDF("load_id")
    )
    assert sorted(files.lines.collect()) == [(2, 1, "line"), (4, 1, "line")]


def test_parse_register_matches_reference_parser_on_random_records(spark):
    rng = Random(3)

    def make_random_field() -> str:
        text = "".join(rng.choices('a" ,\\\r\t\0#é\ufeff', k=rng.randrange(5)))
        quoted = '"' + text.replace('"', '""') + '"'
        unquoted = text.replace('"', "").replace(",", "")
        return rng.choice([quoted] * 20 + [unquoted] * 20 + [text])

    lines = [
        ",".join(make_random_field() for _ in REGISTER_FIELDS) for _ in range(5000)
    ] + ['"' + 'x""' * 50_000 + '"' + "," * 10]
    expected = []
    for line_no, line in enumerate(lines):
        try:
            fields = parsers.register_rows(f"{line}\r\n")[0] | {"malformed": False}
        except ValueError:
            fields = {"malformed": True}
        expected.append(fields | {"load_id": 1, "record_no": line_no})
    lines_df = spark.createDataFrame(
        [(1, *line) for line in enumerate(lines)],
        "load_id long, line_no long, line string",
    )
    assert_has_records(register.parse_register(lines_df), expected)


def test_record_order_is_preserved_with_small_files_and_splits(
    spark, awkward_data, small_splits, configure
):
    configure("spark.sql.files.maxRecordsPerFile", "70")
    assert_matches_definition(
        queries.register_csv_write(spark, awkward_data),
        "register_csv_write",
        awkward_data,
    )


def test_csv_export_round_trips_postings(spark, folder_with, tmp_path):
    postings = [
        make_posting(line=n, amount=f"-{n}.5", note=f' "quoted", \\{n} ')
        for n in range(1, 30)
    ]
    queries.register_csv_write(
        spark, folder_with(ledger_content=postings), str(tmp_path / "export")
    )
    part_files = sorted(Path(tmp_path, "export", "source_id=1").glob("part-*"))
    (tmp_path / "whole.csv").write_bytes(
        b"".join(part.read_bytes() for part in part_files)
    )

    parsed_df = register.parse_register(
        text_files.read_file(spark, str(tmp_path / "whole.csv"), 1).lines
    )
    typed_df = cast_rows(parsed_df).drop(
        "load_id", "malformed", "is_bad", *REGISTER_FIELDS
    )
    assert_has_records(
        typed_df, [row | {"record_no": row["ledger_line"]} for row in postings]
    )


def test_quarantines_all_rows_of_failed_load_without_duplicates(
    spark, folder_with, tmp_path
):
    failed_rows = make_staged_rows(2, [make_posting(), make_posting()])
    failed_rows[1]["tx_amount"] = "10 EUR"
    folder = folder_with(
        register_rows=make_staged_rows(1, [make_posting()]) + failed_rows + failed_rows
    )
    rejects_df = queries.register_rejects(spark, folder, str(tmp_path / "quarantine"))
    assert rejects_df.collect() == [(2, 6, "tx_amount", "10 EUR")]
    assert_has_records(spark.read.parquet(str(tmp_path / "quarantine")), failed_rows)

"""Test that includes are resolved at the file level, using synthetic journals."""

from tallyhouse.sources.journals.includes import JournalFiles, expand_includes
from tests.support.work import count_shuffled_rows


def test_expands_includes_without_shuffling_lines(spark, split_hot_groups):
    schema = "load_id long, file_path string, journal_text string"
    main_journal = "include a\ncomment\ninclude b\nend comment ; over\ninclude b\ninclude a\ninclude gone\nincluded\n"
    other_files = [
        (1, "/a", "A\r\n# remark\r\n"),
        (1, "/b", "B\ncomment\nhidden\n"),
        (1, "/unread", "C\n"),
    ]
    files = JournalFiles(
        spark.createDataFrame([(1, "/main", main_journal)], schema),
        spark.createDataFrame(other_files, schema),
    )
    lines = expand_includes(files)
    assert count_shuffled_rows(lines) == 0
    assert sorted(([*row.via, row.line_no], row.body) for row in lines.collect()) == [
        *[([1], ""), ([1, 1], "A"), ([2], ""), ([5], ""), ([5, 1], "B"), ([5, 2], "")],
        *[([6], ""), ([6, 1], "A"), ([7], "include gone"), ([8], "included")],
    ]

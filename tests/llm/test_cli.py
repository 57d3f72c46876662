"""Tests for the corpus operators' command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.cli import QUERIES, main
from tests.llm.corpus import make_df


def test_passes_options_to_query_and_does_not_overwrite_output(spark, tmp_path):
    vectors = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, 3.0])]
    make_df(spark, vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    make_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    paths = [str(tmp_path), f"{tmp_path}/result"]
    main(["nearest_neighbours", *paths, "--k", "1", "--every", "2"])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["repeated_substrings", *paths])
    assert sorted(spark.read.parquet(paths[1]).collect()) == [
        (0, 1, 1, 2.0),
        (2, 1, 3, 3.0),
    ]


def test_url_filter_trains_on_specified_table(spark, tmp_path):
    # Synthetic URLs for this test.
    labelled = [
        ("https://casino.example.org/", "block"),
        ("https://library.example.org/", "allow"),
    ]
    pages = [
        (1, "https://my-casino.example.org/7"),
        (2, "https://city-library.example.org/7"),
    ]
    make_df(spark, labelled, "url string, verdict string").write.parquet(
        f"{tmp_path}/labelled"
    )
    make_df(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    main(
        [
            "url_verdicts",
            str(tmp_path),
            f"{tmp_path}/result",
            "--labelled-urls",
            f"{tmp_path}/labelled",
        ]
    )
    verdicts = spark.read.parquet(f"{tmp_path}/result").select("page_id", "verdict")
    assert dict(verdicts.collect()) == {1: "block", 2: "allow"}


def test_every_query_has_help_text(capsys):
    for query in QUERIES:
        with pytest.raises(SystemExit, match="0"):
            main([query.__name__, "--help"])
        assert "a new folder for the result" in capsys.readouterr().out

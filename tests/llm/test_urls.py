"""Test URL rules against hand-derived results and the model on unseen hosts. All URLs are synthetic."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.queries import URL_RULES
from tallyhouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.llm import corpus
from tests.llm.corpus import make_df, words

LABELLED_SCHEMA = "url string, verdict string"
URL_CASES = [
    (
        "https://WWW.Example.COM/en/A?x=/fr/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", BLOCK),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com", "example.com", "", None, None),
    ("http://example.com?next=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("://net/fr/\nx#y", "net", "/fr/\nx", "net/fr/", BLOCK),
    (
        "a://É.example.net/es/b://example.com/",
        "É.example.net",
        "/es/b://example.com/",
        "net/es/",
        BLOCK,
    ),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(seed: str) -> list[tuple[str, str]]:
    templates = [
        ("{}-casino.example.org/{}", BLOCK),
        ("{}.example.org/pills/{}", BLOCK),
        ("{}.example.org/{}", ALLOW),
    ]
    templates += [
        ("{}-news.example.org/{}", ALLOW),
        ("{}.example.org/casino-history/{}", ALLOW),
    ]
    return [
        (f"https://{template.format(*words(2, (seed, template, n)))}", verdict)
        for n in range(40)
        for template, verdict in templates
    ]


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    invalid_rows = [
        (None, ALLOW),
        ("https://example.org/", None),
        ("https://example.org/", "unsure"),
    ]
    return train_url_model(
        corpus.with_clashing_columns(
            make_df(
                spark, make_labelled_urls("taught") * 2 + invalid_rows, LABELLED_SCHEMA
            ),
            "label",
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    result = apply_rules(
        make_df(spark, [row[:1] for row in URL_CASES], "url string"), URL_RULES
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(URL_CASES, key=str)


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule(BLOCK, "org", "/ab"), UrlRule(ALLOW, "x.org")]
    assert (
        apply_rules(make_df(spark, [("http://x.org/ab",)], "url string"), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    predictions = classify_urls(
        make_df(spark, make_labelled_urls("unseen"), "url string, truth string"),
        [],
        model,
    ).collect()
    assert sum(row.verdict == row.truth for row in predictions) >= 0.97 * len(
        predictions
    )


def test_rules_override_model_and_edge_case_rows_are_classified(spark, model):
    urls = [
        *(row[0] for row in URL_CASES),
        None,
        "https://x-casino.example.com/pills/",
        f"http://x.org/{'é/' * 50_000}",
    ]
    pages = corpus.with_clashing_columns(
        make_df(spark, zip(urls), "url string"), "host", "verdict", "score"
    )
    rows = corpus.assert_clashing_columns_survive(
        classify_urls(pages, URL_RULES, model)
    )
    assert len(rows) == len(urls) and all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.score <= 1 for row in rows
    )
    assert [(row.verdict, row.score > 0.5) for row in rows if "casino" in row.host] == [
        (ALLOW, True)
    ]


def test_handles_empty_inputs(spark):
    untrained = train_url_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        classify_urls(make_df(spark, [], "url string"), URL_RULES, untrained).collect()
        == []
    )
    row = classify_urls(
        make_df(spark, [("http://x.org/",)], "url string"), URL_RULES, untrained
    ).first()
    assert (row.verdict, row.score) == (ALLOW, 0.5)


def test_query_classifies_all_pages_without_python_udf_or_shuffle(spark, sample_data):
    result = queries.url_verdicts(
        spark, sample_data, make_df(spark, [], LABELLED_SCHEMA)
    )
    assert (
        result.filter("verdict IS NOT NULL").count()
        == queries.read_table(spark, sample_data, "pages").count()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan

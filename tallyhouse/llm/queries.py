"""Corpus queries with production settings. Each takes a Spark session and a folder of input tables.

The folder contains ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``, each as ``<table>.parquet``.
The classifiers exclude one fold of the documents from training and flag it as ``held_out``, so that every run
can be evaluated on unseen data.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import escape_glob
from tallyhouse.llm import (
    decontamination,
    languages,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    substrings,
    tokens,
    toxicity,
    urls,
)
from tallyhouse.llm.examples import fold_id

_SOURCES_BY_DOMAIN = {
    "web": range(10),
    "encyclopedia": range(10, 16),
    "books": range(16, 18),
}
_DOMAIN_WEIGHTS = {"web": 5, "encyclopedia": 2, "books": 2, "other": 1}
_LANGUAGE_WEIGHTS = {"en": 4, "de": 2, "es": 2, "fr": 2}

MIXTURE_CONFIG = mixing.MixtureConfig(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _SOURCES_BY_DOMAIN.items()
        for source_id in source_ids
    },
    weights={(domain,): weight for domain, weight in _DOMAIN_WEIGHTS.items()}
    | {
        (domain, lang): weight
        for domain in _DOMAIN_WEIGHTS
        for lang, weight in _LANGUAGE_WEIGHTS.items()
    },
    max_epochs=2,
    seed=7,
)
MIXTURE_PERCENT = 80

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(escape_glob(f"{folder}/{table_name}.parquet"))


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``every``."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % every == 0), k
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents for each epoch according to `MIXTURE_CONFIG`, targeting 80% of the corpus word count."""
    mixture = mixing.mix_sources(
        read_table(spark, folder, "documents"), MIXTURE_CONFIG, percent=MIXTURE_PERCENT
    )
    return mixture.select("doc_id", *mixing.LEVELS, "epoch", "n_tokens", "tokens_taken")


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(0, of=5)
    model = quality.train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(threshold)
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of its remaining words."""
    deduplicated = substrings.remove_repeated_substrings(
        read_table(spark, folder, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def url_verdicts(
    spark: SparkSession, folder: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on ``url`` and ``verdict`` pairs."""
    classified = urls.classify_urls(
        read_table(spark, folder, "pages"),
        URL_RULES,
        urls.train_url_model(labelled_urls),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Predict the probability that each document is toxic and identify its offending sentences."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(1, of=3)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(threshold), "offending"
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed ``context_length``.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    counts = tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_file)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > context_length).alias("over_limit"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language distribution."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(0, of=5)
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "languages")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def _is_held_out(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id have no fold and are never held out."""
    return fold_id(of).eqNullSafe(fold).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")

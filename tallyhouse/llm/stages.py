"""Pipeline stages that turn raw documents into a training mixture, and a runner that applies them in order.

Each stage takes a Spark session, the previous stage's output and the corpus folder. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.languages import identify_languages, train_language_model
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import MIXTURE_PERCENT, MIXTURE_CONFIG, read_table
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.plans.scratch import spill

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep documents whose primary language scores at least `MIN_LANGUAGE_SCORE`, and fill in null ``lang`` values.

    The model is trained on documents that have a language label. Texts that are null or have no letters are always
    dropped; if there are no labels, nothing else is. Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        _mask_passthrough_columns(docs, "text", "lang"), model
    )
    filtered = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(
        filtered.withColumn("lang", F.coalesce("lang", "lang_pred")),
        docs,
        "text",
        "lang",
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove all repeated passages and update ``n_chars``.

    Documents that have all their words removed, such as duplicate rows, are dropped. Documents with nothing
    removed are returned unchanged, even if their text is null or empty.
    """
    deduplicated = remove_repeated_substrings(
        _mask_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    ).withColumn("n_chars", n_chars)
    return _restore_columns(filtered, docs, "doc_id", "text", "n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Sample and repeat documents using the production mixture config. See `mix_sources` for details."""
    return mix_sources(docs, MIXTURE_CONFIG, percent=MIXTURE_PERCENT)


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, folder, "documents")
    for _, stage in stages:
        docs = spill(stage(spark, docs, folder))
    return docs


def _get_placeholder_names(docs: DataFrame, input_columns: Sequence[str]) -> list[str]:
    return [
        name if name in input_columns else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _mask_passthrough_columns(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Rename passthrough columns to placeholders so that an operator's output columns cannot overwrite them."""
    return docs.toDF(*_get_placeholder_names(docs, input_columns))


def _restore_columns(df: DataFrame, docs: DataFrame, *input_columns: str) -> DataFrame:
    return df.select(*_get_placeholder_names(docs, input_columns)).toDF(*docs.columns)

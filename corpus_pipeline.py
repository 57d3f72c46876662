"""Build a training data mixture from raw documents. See `tallyhouse.llm.stages` for each stage's filtering rules."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the mixture from the ``documents`` table in ``sf_dir``, one row per occurrence of a cleaned document."""
    return stages.run_stages(spark, sf_dir, STAGES)

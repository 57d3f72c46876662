"""Filtering pages by URL: rules where one fits, else logistic regression on hashed character n-grams.

Training and judging are both done with built-in functions. Judging needs no shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import with_result_columns
from tallyhouse.plans.scratch import workspace

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 5_000

_NGRAM_LENGTHS = (3, 4, 5)
_NUM_FEATURES = 1 << 16
_BIAS_INDEX = _NUM_FEATURES
_EXAMPLES_PER_TASK = 5_000
# Steps of gradient descent with momentum, each weight's being scaled by the size of its past gradients.
_STEPS = 20
_RATE = 0.7
_MOMENTUM = 0.8
_DAMPING = 3e-3
_RIDGE = 1e-5


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Whether it applies to a row's ``host`` and ``path``."""
        within = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return within & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """One weight for each hashed n-gram, followed by the bias."""

    weights: Sequence[float]

    def block_probability(self) -> Column:
        """The model's belief that a row's ``host`` and ``path`` should be blocked."""
        # The optimizer folds this into one constant array.
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")

        def add(total: Column, feature: Column) -> Column:
            return F.struct(
                (total["sum"] + weights[feature]).alias("sum"),
                (total["count"] + 1).alias("count"),
            )

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("count"))
        margin = F.aggregate(
            _ngram_features(),
            start,
            add,
            lambda total: total["sum"] / F.sqrt(total["count"]),
        )
        return _sigmoid(margin + self.weights[_BIAS_INDEX])


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest ``rule`` that fits and its ``verdict``, or nulls.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case. The path goes on up
    to ``?`` or ``#``. Both are empty for a URL that is null or has no ``://``. Of equally long rules the first counts.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", part), F.lit(""))
        for part in (1, 2)
    )
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    split = with_result_columns(pages, {"host": lowered, "path": path})
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    nothing = F.lit(None).cast("string")
    return with_result_columns(
        split,
        {
            "rule": F.coalesce(
                *[F.when(rule.fits(), rule.name) for rule in longest_first], nothing
            ),
            "verdict": F.coalesce(
                *[F.when(rule.fits(), rule.verdict) for rule in longest_first], nothing
            ),
        },
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """`apply_rules`, with the model's ``score`` for every row. Where no rule fits, a score above ``threshold`` blocks.

    Every row is returned, repeated ones too, and URLs of any length are read in full. A URL that is null or
    malformed is scored on its empty host and path.
    """
    scored = with_result_columns(
        apply_rules(pages, rules), {"score": model.block_probability()}
    )
    guess = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", guess))


def train_url_model(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> UrlModel:
    """Fit a model to a table of ``url`` and ``verdict``.

    Rows with another verdict than `ALLOW` or `BLOCK` are ignored, and rows that agree in host, path and verdict count
    once. Of more than ``max_examples``, that many are chosen by hash. Without examples every score is one half.
    """
    verdicts = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples = apply_rules(
        verdicts.select(
            "url", (F.col("verdict") == BLOCK).cast("double").alias("label")
        ),
        [],
    )
    examples = examples.select(
        "host", "path", "label", F.xxhash64("host", "path", "label").alias("example")
    ).distinct()
    sample = (
        examples.orderBy("example")
        .limit(max_examples)
        .select("example", "label", _ngram_features().alias("features"))
    )

    weights = [0.0] * (_NUM_FEATURES + 1)
    with workspace(labelled.sparkSession) as store:
        sample = store(sample)
        if count := sample.count():
            tasks = ceil(count / _EXAMPLES_PER_TASK)
            grams = sample.select(
                "example",
                "label",
                F.explode("features"),
                1 / F.sqrt(F.size("features")),
            )
            entries = grams.union(
                sample.select("example", "label", F.lit(_BIAS_INDEX), F.lit(1.0))
            )
            entries = store(
                entries.toDF("example", "label", "feature", "value")
            ).coalesce(tasks)
            at_rest = dict.fromkeys(("weight", "velocity", "squares"), F.lit(0.0))
            state = store(entries.select("feature").distinct().withColumns(at_rest))
            for _ in range(_STEPS):
                state = store(_run_gradient_step(state, entries, count))
            for feature, weight in state.select("feature", "weight").collect():
                weights[feature] = round(weight, 6)
    return UrlModel(weights)


def _run_gradient_step(
    state: DataFrame, entries: DataFrame, examples: int
) -> DataFrame:
    """One step of training. What is broadcast has a row for each feature or for each example, at most."""
    weighted = entries.join(F.broadcast(state), "feature")
    margins = weighted.groupBy("example", "label").agg(
        F.sum(F.col("weight") * F.col("value")).alias("margin")
    )
    errors = margins.select(
        "example", (_sigmoid(F.col("margin")) - F.col("label")).alias("error")
    )
    slope = F.sum(F.col("error") * F.col("value")) / examples + _RIDGE * F.col("weight")
    sloped = (
        weighted.join(F.broadcast(errors), "example")
        .groupBy(*state.columns)
        .agg(slope.alias("slope"))
    )
    squares = F.col("squares") + F.col("slope") ** 2
    velocity = _MOMENTUM * F.col("velocity") - _RATE * F.col("slope") / (
        F.sqrt(squares) + _DAMPING
    )
    return sloped.select("feature", F.col("weight") + velocity, velocity, squares).toDF(
        *state.columns
    )


def _ngram_features() -> Column:
    """The hashed n-grams of ``host`` and of ``path``, each between marks for its ends. Never empty."""

    def grams(part: str, length: int) -> Column:
        marked = F.concat(F.lit("^^"), part, F.lit("$"))
        # A lookahead finds overlapping n-grams in one pass, where each substring would count from the start again.
        found = F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return F.transform(
            found, lambda gram: F.pmod(F.hash(F.lit(part), gram), F.lit(_NUM_FEATURES))
        )

    return F.concat(
        *[grams(part, length) for part in ("host", "path") for length in _NGRAM_LENGTHS]
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))

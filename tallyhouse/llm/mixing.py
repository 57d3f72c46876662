"""Mixing sources to target weights, by hierarchical budgeting of tokens.

Documents hang in a tree of domains, languages and sources. What each subtree can supply is summed upwards, and the
budget is then divided downwards by weight. A child that cannot fill its share leaves the rest to its siblings, and
only what they cannot supply together goes to the siblings of an ancestor. Each leaf reads its documents epoch after
epoch, each epoch in a seeded order of its own, and stops exactly at its quota.

Everything is done with built-in functions, and no leaf is sorted as a whole.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    limit_per_group,
    with_result_columns,
)
from tallyhouse.plans.joins import lookup_join, unique_column_name
from tallyhouse.plans.scratch import materialize, materialize_if_shuffled, workspace

LEVELS = ("domain", "lang", "source")
_SAMPLING_HASH_DIGITS = 15


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture should look like.

    ``domains`` names the domain of each source; the others are in ``other_domain``. ``weights`` gives whole-number
    weights to nodes by their paths, such as ``("web",)`` or ``("web", "fr", "crawl")``. A weight counts only among
    siblings. It is 1 unless given, and 0 leaves a subtree out. No document is read more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str | None, ...], int] = field(default_factory=dict)
    max_epochs: int = 1
    seed: int = 0
    other_domain: str = "other"

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or any(
            weight < 0 or weight != int(weight) for weight in self.weights.values()
        ):
            raise ValueError(
                "A recipe needs at least one epoch, and whole weights that are not negative"
            )

    def leaf(self) -> Column:
        """A document's path in the tree."""
        named = F.create_map(
            *map(F.lit, chain.from_iterable(self.domains.items()))
        ).cast("map<string, string>")
        domain = F.coalesce(
            F.try_element_at(named, F.col("source")), F.lit(self.other_domain)
        )
        return F.array(
            domain, F.col("lang").cast("string"), F.col("source").cast("string")
        )

    def weight(self, path: Column) -> Column:
        """The weight of the node at a path."""
        given = [
            F.when(
                path == F.array(*[F.lit(name).cast("string") for name in names]),
                int(weight),
            )
            for names, weight in self.weights.items()
        ]
        return F.coalesce(*given, F.lit(1)).cast("long")

    def turn(self, epoch: Column, key: Column) -> Column:
        """What the documents of a leaf are sorted by in an epoch."""
        digest = F.md5(F.concat_ws(":", F.lit(self.seed), epoch, key["id"]))
        draw = F.conv(F.substring(digest, 1, _SAMPLING_HASH_DIGITS), 16, 10).cast(
            "long"
        )
        return F.struct(draw.alias("draw"), key.alias("key"))


def word_count() -> Column:
    """The default measure of a document's tokens: the words of its ``text``."""
    return F.regexp_count("text", F.lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame,
    recipe: MixtureConfig,
    *,
    budget: int | None = None,
    percent: int = 100,
    tokens: Column | None = None
) -> DataFrame:
    """One row for each reading of a document, with ``domain``, ``epoch``, ``n_tokens`` and ``tokens_taken``.

    The mixture has ``budget`` tokens, or else ``percent`` of those in the corpus, or all that the recipe allows if
    that is less. ``tokens`` measures a document and defaults to `word_count`. Epochs count from 0. Texts stay whole:
    where a leaf's quota ends within a document, ``tokens_taken`` says how much of it belongs to the mixture.

    A null ``lang`` or ``source`` is a node like any other. Documents without tokens, null texts among them, are
    never chosen. Rows with the same id, text and leaf are one document, read once per epoch. A hash of the text
    orders documents whose ids are equal or null.
    """
    docs = materialize_if_shuffled(docs)
    leaf, key, size, plan = (
        unique_column_name(docs, name) for name in ("leaf", "key", "size", "plan")
    )
    tokens = F.coalesce(word_count() if tokens is None else tokens, F.lit(0)).cast(
        "long"
    )
    placed = docs.withColumns({leaf: recipe.leaf(), key: document_key()})

    with workspace(docs.sparkSession) as store:
        measured = placed.select(leaf, key, tokens).toDF("leaf", "key", "size")
        sizes = store(
            measured.groupBy("leaf", "key").agg(F.max("size").alias("size"))
        ).filter("size > 0")
        supply = sizes.groupBy("leaf").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("documents")
        )
        supply = materialize(supply)
        if budget is None:
            budget = (supply.agg(F.sum("tokens")).first()[0] or 0) * percent // 100
        readings = _sample_epochs(
            sizes, materialize(allocate_token_quotas(supply, recipe, budget)), recipe
        )
        readings = materialize(readings.toDF(leaf, key, size, plan))

    chosen = (
        limit_per_group(placed, 1, [leaf, key])
        .join(readings, [leaf, key])
        .withColumn(plan, F.explode(plan))
    )
    results = {
        "domain": F.col(leaf)[0],
        "epoch": F.col(plan)["epoch"],
        "n_tokens": F.col(size),
        "tokens_taken": F.col(plan)["taken"],
    }
    return with_result_columns(chosen, results).drop(leaf, key, size, plan)


def allocate_token_quotas(
    supply: DataFrame, recipe: MixtureConfig, budget: int
) -> DataFrame:
    """Add a ``quota`` to a table of the ``tokens`` in each ``leaf``. Leaves below a weight of 0 are left out."""
    paths = [F.slice("leaf", 1, depth) for depth in range(1, len(LEVELS) + 1)]
    wanted = supply.filter(F.least(*map(recipe.weight, paths)) > 0)
    quotas = None
    for path in paths:
        nodes = wanted.groupBy(path.alias("path")).agg(
            (F.sum("tokens") * recipe.max_epochs).alias("capacity")
        )
        parent = F.slice("path", 1, F.size("path") - 1)
        nodes = nodes.withColumns(
            {"parent": parent, "weight": recipe.weight(F.col("path"))}
        )
        if quotas is None:
            quotas = _split_parent_budget(
                nodes.withColumn("budget", F.lit(budget).cast("long"))
            )
        else:
            quotas = _split_parent_budget(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    return wanted.join(quotas.toDF("leaf", "quota"), "leaf")


def _split_parent_budget(nodes: DataFrame) -> DataFrame:
    """``path`` and ``quota``: each parent's ``budget`` divided by ``weight``, with no child above its ``capacity``.

    Children run short in the order of capacity over weight, so running totals show which of them do. The others
    share what is left, rounded so that not a token is lost.
    """

    def exact(number: Column) -> Column:
        return number.cast("decimal(19, 0)")

    capacity = F.col("capacity")
    weight = F.col("weight")
    budget = F.col("budget")
    family = Window.partitionBy("parent")
    ordered = family.orderBy(capacity / weight, "path")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    budget_left = budget - (F.sum(capacity).over(so_far) - capacity)
    weight_left = F.sum(weight).over(family) - (F.sum(weight).over(so_far) - weight)
    nodes = nodes.withColumn(
        "short",
        exact(capacity) * exact(weight_left) <= exact(budget_left) * exact(weight),
    )

    short = F.col("short")
    claim = F.when(short, 0).otherwise(weight)
    rest = budget - F.sum(F.when(short, capacity).otherwise(0)).over(family)

    def share_of(claims: Column) -> Column:
        return F.call_function(
            "div", exact(rest) * exact(claims), F.sum(claim).over(family)
        )

    claimed = F.sum(claim).over(so_far)
    quota = F.when(short, capacity).otherwise(
        share_of(claimed) - share_of(claimed - claim)
    )
    return nodes.select("path", quota.alias("quota"))


def _sample_epochs(
    sizes: DataFrame, quotas: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """``leaf``, ``key`` and ``size`` of each chosen document, and the tokens ``taken`` from it in each ``epoch``.

    Only a leaf's last epoch is incomplete. Its order is cut into about the square root of the number of documents
    ranges, and only the range in which the quota ends is sorted.
    """
    leaves = quotas.select(
        "leaf",
        F.expr("quota div tokens").cast("int").alias("last_epoch"),
        (F.col("quota") % F.col("tokens")).alias("rest"),
        F.ceil(F.lit(16.0**_SAMPLING_HASH_DIGITS) / F.sqrt("documents")).alias(
            "range_width"
        ),
    )
    drawn = lookup_join(sizes, leaves, ["leaf"]).withColumn(
        "turn", recipe.turn(F.col("last_epoch"), F.col("key"))
    )
    drawn = drawn.withColumn("range", F.expr("turn.draw div range_width"))

    def tokens_before(order: str, *group: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*group).orderBy(order)) - F.col(
            "size"
        )

    ranges = drawn.groupBy("leaf", "rest", "range").agg(F.sum("size").alias("size"))
    ranges = ranges.withColumn(
        "room", F.col("rest") - tokens_before("range", "leaf")
    ).filter("room > 0")
    end = F.max(F.struct("range", "room")).alias("end")
    ended = lookup_join(drawn, ranges.groupBy("leaf").agg(end), ["leaf"], "left")

    at_end = F.col("range").eqNullSafe(F.col("end.range"))
    room = F.col("end.room") - tokens_before("turn", "leaf", "range")
    plain = ended.filter(~at_end).withColumn(
        "last", F.when(F.col("range") < F.col("end.range"), F.col("size"))
    )
    taken = plain.union(ended.filter(at_end).withColumn("last", F.least("size", room)))

    def reading(epoch: Column) -> Column:
        tokens = F.when(epoch < F.col("last_epoch"), F.col("size")).otherwise(
            F.col("last")
        )
        return F.struct(epoch.alias("epoch"), tokens.alias("taken"))

    plan = F.filter(
        F.transform(F.sequence(F.lit(0), "last_epoch"), reading),
        lambda read: read["taken"] > 0,
    )
    return taken.filter("last_epoch > 0 OR last > 0").select(
        "leaf", "key", "size", plan
    )

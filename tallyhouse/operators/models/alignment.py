"""Map each source's accounts to a standard chart of accounts inferred from the ledgers.

The chart is the part of the account tree shared by many sources, ignoring case and whitespace. An account
on the chart, or below one of its leaves, is resolved by name (``settled``). These accounts are the training data
for mapping each payee's debits and credits to chart nodes. Every other account is assigned to the deepest node
that wins a weighted majority vote over its features: its payees and the names in its path.

A node is an array of normalized names. An account's anchor is the deepest node in its path that is on the chart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import value_at_max_weight
from tallyhouse.functions.postings import all_not_null, is_debit, is_live
from tallyhouse.functions.text import plain_form
from tallyhouse.plans.joins import add_membership_flag, lookup_join
from tallyhouse.plans.scratch import materialize

_MIN_CONFIDENCE = 0.5
_ACCOUNT_KEYS = ["source_id", "ledger_account"]
_FEATURE_KEYS = ["kind", "clue"]


def chart_alignment(content: DataFrame, min_source_share: float = 0.1) -> DataFrame:
    """Map each source account to a ``standard_account``, with the match ``basis`` and ``confidence``.

    The basis is ``name`` (the account is on the chart), ``learned`` (predicted from payee and name features),
    ``parent`` (its nearest ancestor on the chart) or ``none``, in which case ``standard_account`` is null.
    """
    postings = content.filter(is_live() & all_not_null("ledger_account"))
    posting_counts = postings.groupBy(*_ACCOUNT_KEYS).agg(
        F.count("*").alias("postings")
    )
    accounts = materialize(
        posting_counts.withColumn(
            "names", F.split(plain_form("ledger_account"), " ?: ?")
        )
    )
    chart = materialize(_build_standard_chart(accounts, min_source_share))
    anchored_accounts = materialize(_with_anchor_node(accounts, chart))

    payee_features = materialize(
        lookup_join(_extract_payee_features(postings), anchored_accounts, _ACCOUNT_KEYS)
    )
    votes = materialize(_fit_feature_votes(payee_features.filter("settled"), chart))
    unresolved_features = payee_features.unionByName(
        _extract_name_features(anchored_accounts)
    ).filter("NOT settled")
    predictions = anchored_accounts.join(
        _select_best_nodes(unresolved_features, votes), _ACCOUNT_KEYS, "left"
    )

    basis = (
        F.when(F.col("anchor") == F.col("names"), "name")
        .when(all_not_null("node"), "learned")
        .when(all_not_null("anchor"), "parent")
    )
    mappings = predictions.withColumns(
        {
            "basis": basis.otherwise("none"),
            "node": F.coalesce("node", "anchor"),
            "confidence": F.coalesce(
                "confidence", all_not_null("anchor").cast("double")
            ),
        }
    )
    aligned_accounts = lookup_join(mappings, chart, ["node"], "left")
    return aligned_accounts.select(
        *_ACCOUNT_KEYS, "postings", "standard_account", "basis", "confidence"
    )


def _explode_path_nodes(df: DataFrame, path: str) -> DataFrame:
    """Explode each row into one row per prefix of the ``path`` array, stored in ``node``."""
    levels = df.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(path))))
    return levels.withColumn("node", F.slice(path, 1, F.col("depth"))).drop("depth")


def _build_standard_chart(accounts: DataFrame, min_source_share: float) -> DataFrame:
    """Return each widely used ``node`` with its most frequent spelling, ``sources`` count and ``has_children``."""
    min_sources = max(
        2, min_source_share * accounts.select("source_id").distinct().count()
    )
    account_nodes = _explode_path_nodes(accounts, "names")
    node_counts = account_nodes.groupBy("node").agg(
        F.count_distinct("source_id").alias("sources"),
        F.count_distinct(
            F.when(F.col("node") == F.col("names"), F.col("source_id"))
        ).alias("posting_sources"),
    )
    common_nodes = materialize(
        node_counts.filter(F.col("sources") >= min_sources).withColumn(
            "root", F.col("node")[0]
        )
    )
    # Exclude even a widely used root unless enough sources post to the same account in its subtree.
    roots = (
        common_nodes.filter(F.col("posting_sources") >= min_sources)
        .select("root")
        .distinct()
    )
    parents = common_nodes.select(F.slice("node", 1, F.size("node") - 1)).distinct()
    chart = add_membership_flag(
        lookup_join(common_nodes, roots, ["root"]), "node", parents, "has_children"
    )

    spelling = F.array_join(
        F.slice(F.split("ledger_account", ":"), 1, F.size("node")), ":"
    ).alias("spelling")
    spelling_counts = (
        lookup_join(account_nodes, chart, ["node"])
        .groupBy("node", "sources", "has_children", spelling)
        .count()
    )
    canonical_name = value_at_max_weight("spelling", "count").alias("standard_account")
    return spelling_counts.groupBy("node", "sources", "has_children").agg(
        canonical_name
    )


def _with_anchor_node(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Add each account's nullable ``anchor`` and a ``settled`` flag marking accounts resolved by name."""
    account_nodes = lookup_join(
        _explode_path_nodes(accounts, "names"), chart, ["node"], "left"
    )
    is_resolved = all_not_null("sources") & (
        (F.col("node") == F.col("names")) | ~F.col("has_children")
    )
    return account_nodes.groupBy(*accounts.columns).agg(
        F.max(F.when(all_not_null("sources"), F.col("node"))).alias("anchor"),
        F.bool_or(is_resolved).alias("settled"),
    )


def _extract_payee_features(postings: DataFrame) -> DataFrame:
    """Count postings by account, payee and direction (debit or credit)."""
    feature = F.concat(
        F.when(is_debit(), "+").otherwise("-"), plain_form("ledger_payee")
    ).alias("clue")
    return (
        postings.filter(F.trim("ledger_payee") != "")
        .groupBy(*_ACCOUNT_KEYS, F.lit("payee").alias("kind"), feature)
        .count()
    )


def _extract_name_features(anchored_accounts: DataFrame) -> DataFrame:
    """Emit one feature for each name in an account's path that is not in its anchor."""
    unmatched_names = F.array_except("names", F.coalesce("anchor", F.array()))
    return anchored_accounts.withColumn("clue", F.explode(unmatched_names)).withColumns(
        {"kind": F.lit("name"), "count": F.lit(1)}
    )


def _fit_feature_votes(resolved_payees: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute the ``share`` of each feature's occurrences at or below each ``node``."""
    chart_names = chart.select(
        F.lit("name"), F.element_at("node", -1), "node", "sources"
    )
    examples = resolved_payees.select(*_FEATURE_KEYS, "anchor", "count").union(
        chart_names
    )
    feature_totals = examples.groupBy(*_FEATURE_KEYS).agg(F.sum("count").alias("uses"))
    node_counts = (
        _explode_path_nodes(examples, "anchor")
        .groupBy(*_FEATURE_KEYS, "node")
        .agg(F.sum("count").alias("here"))
    )
    return node_counts.join(feature_totals, _FEATURE_KEYS).select(
        *_FEATURE_KEYS, "node", F.expr("here / uses").alias("share")
    )


def _is_below_anchor() -> Column:
    return ~all_not_null("anchor") | F.expr(
        "size(node) > size(anchor) AND slice(node, 1, size(anchor)) = anchor"
    )


def _select_best_nodes(features: DataFrame, votes: DataFrame) -> DataFrame:
    """Select the deepest ``node`` below each account's anchor whose ``confidence`` exceeds the threshold, if any."""
    known_features = materialize(
        lookup_join(
            features,
            votes.select(*_FEATURE_KEYS).distinct(),
            _FEATURE_KEYS,
            "left_semi",
        )
    )
    # Weight an account's feature kinds equally, then split each kind's weight among its features by frequency.
    kind_totals = known_features.groupBy(*_ACCOUNT_KEYS, "kind").agg(
        F.sum("count").alias("of_kind")
    )
    kind_totals = kind_totals.withColumn(
        "kinds", F.count("*").over(Window.partitionBy(*_ACCOUNT_KEYS))
    )
    weighted_features = lookup_join(
        known_features, kind_totals, [*_ACCOUNT_KEYS, "kind"]
    ).withColumn("say", F.expr("count / of_kind / kinds"))

    candidate_votes = lookup_join(weighted_features, votes, _FEATURE_KEYS).filter(
        _is_below_anchor()
    )
    scores = candidate_votes.groupBy(*_ACCOUNT_KEYS, "node").agg(
        F.round(F.sum(F.expr("say * share")), 6).alias("confidence")
    )
    deepest_node = F.max(F.struct(F.size("node"), "confidence", "node")).alias("best")
    best_nodes = (
        scores.filter(F.col("confidence") > _MIN_CONFIDENCE)
        .groupBy(*_ACCOUNT_KEYS)
        .agg(deepest_node)
    )
    return best_nodes.select(*_ACCOUNT_KEYS, "best.node", "best.confidence")

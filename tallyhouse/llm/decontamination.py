"""Finding benchmark items inside documents, by size-partitioned MinHash containment search.

A short item and the long document that quotes it have almost no Jaccard similarity, so their signatures of equal
length would hardly ever agree. Here an item's signature is its k smallest shingle hashes, and a document's is all
its hashes up to a ceiling, which grows with the document. Items are partitioned by size. A partition's k is one
more than the shingles that its largest item may lack, so no contained item can be missed, and its ceiling is the
largest hash in its signatures. A document skips the partitions whose items it is too short to contain. Candidates
are verified on the shingles themselves.

Items often share a template, such as the wording of a question. Shingles that several items have therefore come last
in a signature, or every document with that wording would be paired with all of them.

Everything is done with built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import document_key, doc_id_from_key, with_result_columns
from tallyhouse.plans.joins import lookup_join, salted_join, unique_column_name
from tallyhouse.plans.scratch import materialize, materialize_if_shuffled, spill

# Up to this many hashes of eight bytes are broadcast.
BROADCAST_HASHES = 4_000_000


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` of the item's distinct shingles.

    Words are runs of letters, marks and digits in lower case, so that changes of case, punctuation and layout hide
    nothing. A text with fewer than ``shingle_words`` words is one shingle.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"{self} needs a positive number of words and a percentage"
            )

    def may_lack(self, size: Column) -> Column:
        """How many shingles of an item of this size may be absent from a document that contains it."""
        return F.floor(size * (100 - self.percent) / 100)

    def shingles(self, texts: DataFrame) -> DataFrame:
        """``key``, ``shingle`` and ``hash`` for every place in each ``text``, and the number of its ``places``."""
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        places = F.greatest(F.size("words") - self.shingle_words + 1, F.lit(1))
        starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), places - 1))
        placed = texts.select("key", words.alias("words")).select(
            "key", "words", F.explode(starts).alias("start")
        )
        parts = [
            F.get("words", F.col("start") + offset)
            for offset in range(self.shingle_words)
        ]
        return placed.select(
            "key",
            F.concat_ws(" ", *parts).alias("shingle"),
            F.xxhash64(*parts).alias("hash"),
            places.alias("places"),
        )


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """``doc_id``, ``item_id`` and the exact ``containment`` for each item of a benchmark that a document contains.

    ``benchmark`` has ``item_id`` and ``text``. A null text, or one without words, neither contains nor is contained.
    An item shorter than a shingle is found only in a document of just its words. On either side, rows with the same
    id and text count once, and null ids are reported as they are.
    """
    leaks = _find_benchmark_matches(materialize_if_shuffled(docs), benchmark, rule)
    return leaks.select(
        doc_id_from_key(F.col("key")).alias("doc_id"), "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add to every row whether it is ``contaminated`` according to `contained_items`, and by ``n_items``.

    ``item_id`` and ``containment`` are those of the best contained item, of equals the smallest id; else null.
    """
    docs = materialize_if_shuffled(docs)
    key = unique_column_name(docs, "key")
    found = unique_column_name(docs, "found")
    best = F.min_by("item_id", F.struct(-F.col("containment"), "item_id"))
    summary = F.struct(
        F.count("*").alias("n_items"),
        best.alias("item_id"),
        F.max("containment").alias("containment"),
    )
    summaries = (
        _find_benchmark_matches(docs, benchmark, rule)
        .groupBy(F.col("key").alias(key))
        .agg(summary.alias(found))
    )
    results = {
        "contaminated": F.col(found).isNotNull(),
        "n_items": F.coalesce(F.col(found)["n_items"], F.lit(0)),
        "item_id": F.col(found)["item_id"],
        "containment": F.col(found)["containment"],
    }
    matched = lookup_join(
        docs.withColumn(key, document_key()), summaries, [key], "left"
    )
    return with_result_columns(matched, results).drop(key, found)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """The rows, with all their columns, in which `contained_items` finds nothing."""
    docs = materialize_if_shuffled(docs)
    key = unique_column_name(docs, "key")
    leaky = (
        _find_benchmark_matches(docs, benchmark, rule)
        .select(F.col("key").alias(key))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(key, document_key()), leaky, [key], "left_anti"
    ).drop(key)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text")
    items = materialize(_build_item_signatures(benchmark, rule))
    candidates = materialize(_find_candidate_pairs(texts, items, rule))

    item_shingles = items.select("item", "size", F.inline("shingles")).drop("holders")
    suspects = lookup_join(texts, candidates.select("key").distinct(), ["key"])
    present = (
        _filter_by_hash(rule.shingles(suspects), item_shingles)
        .select("key", "shingle")
        .distinct()
    )
    found = lookup_join(candidates, item_shingles.drop("hash"), ["item"]).join(
        present, ["key", "shingle"]
    )
    overlaps = found.groupBy("key", "item", "size").count()
    contained = overlaps.filter(
        F.col("size") - F.col("count") <= rule.may_lack(F.col("size"))
    )
    return contained.select(
        "key", "item.item_id", (F.col("count") / F.col("size")).alias("containment")
    )


def _build_item_signatures(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Each ``item`` with its ``shingles``, their number ``size``, its size ``partition`` and its ``signature``."""
    texts = benchmark.select(
        F.struct("item_id", F.xxhash64("text").alias("digest")).alias("key"), "text"
    )
    held = materialize(
        rule.shingles(texts)
        .select(F.col("key").alias("item"), "hash", "shingle")
        .distinct()
    )
    counted = lookup_join(
        held, held.groupBy("hash").agg(F.count("*").alias("holders")), ["hash"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "hash", "shingle")))
    items = counted.groupBy("item").agg(rarest_first.alias("shingles"))
    items = items.withColumn("size", F.size("shingles")).withColumn(
        "partition", F.length(F.bin("size"))
    )
    largest_size = F.expr("shiftleft(1L, partition) - 1")

    def signs(shingle: Column, place: Column) -> Column:
        """Commoner shingles are taken only as far as the item itself needs them, not to fill up its partition's k."""
        is_rarest = shingle["holders"] == F.col("shingles")[0]["holders"]
        return place <= rule.may_lack(
            F.when(is_rarest, largest_size).otherwise(F.col("size"))
        )

    return items.withColumn("signature", F.filter("shingles", signs)["hash"])


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """``key`` and ``item`` where a document lacks no more of the signature than it may lack of the whole item."""
    may_lack = rule.may_lack(F.col("size"))
    partitions = items.groupBy("partition").agg(
        F.min(F.col("size") - may_lack), F.max(F.array_max("signature"))
    )
    in_signature = F.lit(False)
    # Sizes double from one partition to the next, so there are at most 31.
    for _, least_overlap, ceiling in partitions.collect():
        in_signature |= (F.col("places") >= least_overlap) & (F.col("hash") <= ceiling)

    needed = (F.size("signature") - may_lack).alias("needed")
    index = items.select("item", needed, F.explode("signature").alias("hash"))
    hits = _filter_by_hash(
        rule.shingles(texts).filter(in_signature).select("key", "hash"), index
    ).distinct()
    votes = lookup_join(hits, index, ["hash"]).groupBy("key", "item", "needed").count()
    return votes.filter("count >= needed").select("key", "item")


def _filter_by_hash(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``hash`` is that of a wanted row."""
    hashes = spill(wanted.select("hash").distinct())
    if hashes.count() <= BROADCAST_HASHES:
        return rows.join(F.broadcast(hashes), "hash", "left_semi")
    return salted_join(rows, hashes, ["hash"], "left_semi")

"""Resolve include directives in multi-file journals and determine the read order of their lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem, escape_glob
from tallyhouse.functions.postings import all_not_null
from tallyhouse.plans.groups import maximum, running
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import (
    materialize,
    materialize_for_union,
    materialize_iteration,
)
from tallyhouse.sources.journals.lines import split_off_notes
from tallyhouse.sources.text_files import split_texts

INCLUDE_PATTERN = r"(?s)^include[ \t]+(.+)\z"
_FILE_KEY = ["load_id", "file"]
_INCLUSION_KEY = [*_FILE_KEY, "via"]


@dataclass(frozen=True)
class JournalFiles:
    """Main and included journal files, both with columns ``load_id``, ``file_path`` and ``journal_text``."""

    # One row per load. If the path is null, only absolute includes can be resolved.
    main: DataFrame
    # Additional files submitted with each load, keyed by absolute path.
    included: DataFrame


def read_with_includes(spark: SparkSession, path: str, load_id: int) -> JournalFiles:
    """Read a journal and its transitive includes breadth-first, skipping missing include targets."""
    fs = FileSystem(spark, path)
    uri = urlsplit(path := fs.absolute(path))
    root = f"{uri.scheme}:{'//' * bool(uri.netloc)}{uri.netloc}"

    def read_files(paths: set[str]) -> DataFrame:
        raw_df = spark.read.text(
            [escape_glob(root + path) for path in paths], wholetext=True
        )
        encoded_path = F.regexp_replace("_metadata.file_path", r"^\w+:(//[^/]*)?", "")
        decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        # Empty files produce no rows, so left join from the requested paths.
        paths_df = spark.range(1).select(
            F.lit(load_id).cast("long"), F.explode(F.lit(sorted(paths)))
        )
        texts = raw_df.select(
            decoded_path.alias("file_path"), F.col("value").alias("journal_text")
        )
        return materialize(
            paths_df.toDF("load_id", "file_path")
            .join(texts, "file_path", "left")
            .fillna("")
        )

    seen = {path.removeprefix(root)}
    frontier = main = read_files(seen)
    included = main.limit(0)
    while True:
        targets = {
            row.target
            for row in _resolve_includes(_directive_lines(frontier))
            .select("target")
            .distinct()
            .collect()
        }
        if not (
            new_paths := {
                target for target in targets - seen if fs.is_file(root + target)
            }
        ):
            return JournalFiles(main, included)
        frontier, seen = read_files(new_paths), seen | new_paths
        included = included.union(frontier)


def expand_includes(journals: JournalFiles) -> DataFrame:
    """Return ``load_id``, ``file``, ``line_no``, ``body`` and ``note`` for each line, once per inclusion of its file.

    ``via`` holds the line numbers of the include chain, so sorting by ``via`` with ``line_no`` appended gives the
    read order. Comments are dropped. Expanded includes become blank lines, while missing or circular includes are
    left unchanged. Expansion takes one iteration per nesting level.

    Inclusions are resolved at file level before the files are split into lines. The result is cheap to re-evaluate.
    """
    path_key = ["load_id", "file_path"]
    texts = journals.main.unionByName(
        journals.included.join(journals.main, path_key, "left_anti")
    )
    texts = materialize(texts.fillna("", ["file_path"]))
    directives = _strip_comment_blocks(materialize(_directive_lines(texts)), _FILE_KEY)
    includes = materialize(directives.filter(_is_include()))
    known_files = texts.select(*path_key).toDF("load_id", "target")
    edges = materialize(
        lookup_join(
            _resolve_includes(includes), known_files, known_files.columns, "left_semi"
        )
    )

    # One row per inclusion of a file, starting with the main journals.
    file_path = F.coalesce("file_path", F.lit(""))
    frontier = journals.main.select(
        "load_id", file_path, F.array().cast("array<long>"), F.array(file_path)
    )
    inclusions = frontier = frontier.toDF(*_FILE_KEY, "via", "open_files")
    should_expand = all_not_null("target") & ~F.array_contains(
        "open_files", F.col("target")
    )
    for depth in count(1):
        children = lookup_join(frontier, edges, _FILE_KEY).filter(should_expand)
        chain_columns = F.array_append("via", F.col("line_no")), F.array_append(
            "open_files", F.col("target")
        )
        frontier = materialize_iteration(
            children.select("load_id", "target", *chain_columns).toDF(
                *inclusions.columns
            ),
            depth,
        )
        if frontier.isEmpty():
            break
        inclusions = inclusions.union(frontier)

    inclusions = materialize(inclusions.hint("rebalance"))
    include_lines = lookup_join(
        lookup_join(includes, edges, [*_FILE_KEY, "line_no"], "left"),
        inclusions,
        _FILE_KEY,
    )
    include_lines = include_lines.select(
        *_INCLUSION_KEY,
        "line_no",
        F.when(should_expand, "").otherwise(F.col("body")).alias("body"),
        "note",
    )

    inclusion_texts = lookup_join(
        inclusions.select(*_INCLUSION_KEY),
        texts.withColumnRenamed("file_path", "file"),
        _FILE_KEY,
    )
    may_have_blocks = F.col("journal_text").startswith("comment") | F.col(
        "journal_text"
    ).contains("\ncomment")
    inclusion_texts = materialize(
        inclusion_texts.repartition("load_id", "via").withColumn(
            "blocks", may_have_blocks
        )
    )
    stripped_lines = materialize_for_union(
        _strip_comment_blocks(
            _content_lines(inclusion_texts.filter("blocks")), _INCLUSION_KEY
        )
    )
    return (
        _content_lines(inclusion_texts.filter("NOT blocks"))
        .unionByName(stripped_lines)
        .unionByName(materialize_for_union(include_lines))
    )


def _is_include() -> Column:
    return F.col("body").rlike(INCLUDE_PATTERN)


def _directive_lines(texts: DataFrame) -> DataFrame:
    """Return candidate include directives and comment block delimiters from files containing ``include``."""
    candidate_files = texts.withColumnRenamed("file_path", "file").filter(
        F.col("journal_text").contains("include")
    )
    line = F.col("line")
    is_candidate = (
        line.startswith("include") | line.startswith("comment") | line.startswith("end")
    )
    return split_off_notes(
        split_texts(candidate_files, "journal_text", _FILE_KEY).filter(is_candidate)
    )


def _content_lines(inclusions: DataFrame) -> DataFrame:
    """Split each file inclusion into lines, dropping comment lines and include directives."""
    lines = split_texts(inclusions, "journal_text", _INCLUSION_KEY).withColumn(
        "start", F.substring("line", 1, 1)
    )
    bodies = split_off_notes(lines.filter(~F.col("start").isin("#", "%", "|", "*")))
    return bodies.filter((F.col("start") != "i") | ~_is_include()).drop("start")


def _strip_comment_blocks(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Replace each block from ``comment`` to ``end comment`` (or end of file) with one blank line."""
    is_block_start = F.col("body") == "comment"
    is_block_end = F.col("body").rlike(r"^end[ \t]+comment\z")
    marker = F.when(
        is_block_start | is_block_end,
        F.struct("line_no", is_block_start.alias("opens")),
    )
    marked_df = running(lines, file_key, ["line_no"], marker=maximum(marker).before())
    filtered_df = marked_df.filter(~F.col("marker.opens").eqNullSafe(True)).drop(
        "marker"
    )
    return filtered_df.withColumn(
        "body", F.when(is_block_start, "").otherwise(F.col("body"))
    )


def _resolve_includes(lines: DataFrame) -> DataFrame:
    """Return the location and ``target`` path of each include, with ``.`` and ``..`` resolved."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    include_path = F.regexp_extract("body", INCLUDE_PATTERN, 1)
    joined_path = F.when(
        F.col("file").startswith("/"), F.concat("file", F.lit("/../"), include_path)
    )
    path = F.when(include_path.startswith("/"), include_path).otherwise(joined_path)
    segments = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"), apply_segment
    )
    target = F.concat(F.lit("/"), F.array_join(segments, "/")).alias("target")
    return lines.filter(_is_include()).select(*_FILE_KEY, "line_no", target)

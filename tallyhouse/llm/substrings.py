"""Substring deduplication: remove every passage that occurs more than once in a corpus.

Each fixed-size sliding window of words gets two Rabin-Karp hashes: one assigns it to a bucket, and the other
detects duplicates within that bucket. The bucket count scales with the corpus, so both the number of distinct
windows per bucket (the only state a task keeps) and the collision probability per window (about 2 ** -44) are
independent of corpus size. Repeated windows are then shuffled by document and merged into maximal intervals.
Windows are shuffled as packed arrays, since per-row overhead would otherwise dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import document_key, limit_per_group, with_result_columns
from tallyhouse.llm.tasks import (
    Columns,
    with_arrow_columns,
    build_struct_lists,
    distribute_library,
)
from tallyhouse.llm.textblocks import (
    counts_to_offsets,
    enumerate_groups,
    splitmix64,
    rolling_hashes,
    flag_run_starts,
    iter_text_blocks,
)
from tallyhouse.plans.joins import salted_join, unique_column_name
from tallyhouse.plans.scratch import materialize_if_shuffled, spill, workspace

WINDOW_WORDS = 35

# Bytes of input text per bucket, and per block for map-side duplicate detection before the shuffle.
_BUCKET_BYTES = 4 << 20
_COMBINE_BYTES = 2 << 20
# Buckets skewed by a frequent passage are processed in chunks of about this many windows.
_WINDOWS_AT_ONCE = 1 << 20
_COUNTING_BASE = 0xD1342543DE82EF95
_DEALING_BASE = 0xF1357AEA2E62A9C5
_POSITION_DTYPE = np.dtype([("id", "<i8"), ("digest", "<i8"), ("start", "<i4")])
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("place", _POSITION_DTYPE)])
_PACKETS_SCHEMA = "bucket long, records binary"
_INTERVALS_SCHEMA = (
    "id long, digest long, intervals array<struct<start: int, end: int>>"
)


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, passes: int = 2
) -> DataFrame:
    """Remove from ``text`` all words covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats within
    one document, and duplicates are detected on the original input. Each passage is removed with its trailing
    whitespace; the rest of the text is unchanged. Adds ``n_words``, ``n_removed`` and ``removed``, the maximal
    intervals of removed words (zero-based, end-exclusive).

    All rows are returned. Null texts stay null and have zero words, and texts shorter than a window are unchanged.
    Each row is a separate document regardless of its id, so duplicate rows count as repeats of each other. Task
    memory is proportional to the longest text in the task.

    Windows are counted in ``passes`` sequential passes. More passes use less disk but scan the input more often.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be positive")
    docs = materialize_if_shuffled(docs)
    join_key = unique_column_name(docs, "key")
    intervals_col = unique_column_name(docs, "intervals")
    intervals = _find_repeated_intervals(docs, window_words, passes)
    intervals = intervals.select(
        F.struct("id", "digest").alias(join_key),
        F.col("intervals").alias(intervals_col),
    )
    joined = salted_join(
        docs.withColumn(join_key, document_key().dropFields("nameless")),
        intervals,
        [join_key],
        "left",
    )
    removed = F.coalesce(intervals_col, F.array())
    deduplicated = with_arrow_columns(
        joined,
        _remove_intervals,
        "text string, n_words long, n_removed long",
        F.col("text"),
        removed,
    )
    return with_result_columns(deduplicated, {"removed": removed}).drop(
        join_key, intervals_col
    )


def _find_repeated_intervals(
    docs: DataFrame, window_words: int, passes: int
) -> DataFrame:
    spark = docs.sparkSession
    distribute_library(spark)
    texts = docs.select(document_key().alias("key"), "text").select(
        "key.id", "key.digest", "text"
    )
    doc_counts = texts.groupBy(
        "id", "digest", F.octet_length("text").alias("bytes")
    ).count()
    total_bytes, max_copies = (
        doc_counts.agg(F.sum("bytes"), F.max("count")).fillna(0).first()
    )
    counter = _WindowCounter(
        window_words, passes, max(passes, ceil(total_bytes / _BUCKET_BYTES))
    )

    def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return counter.keep_repeated(batches)

    with workspace(spark) as materialize:
        if max_copies > 2:
            # Two copies of a row are enough to detect its repeats; more would all be merged in one skewed bucket.
            texts = materialize(limit_per_group(texts, 2, ["id", "digest"]))
        shards = (
            texts.mapInArrow(partial(counter.deal, pass_index), _PACKETS_SCHEMA)
            for pass_index in range(passes)
        )
        repeats = [
            materialize(
                shard.groupBy("bucket").applyInArrow(keep_repeated, _PACKETS_SCHEMA)
            )
            for shard in shards
        ]
        by_document = reduce(DataFrame.union, repeats).groupBy("bucket")
        return spill(
            by_document.applyInArrow(
                lambda table: counter.merge(table), _INTERVALS_SCHEMA
            )
        )


@dataclass(frozen=True)
class _WindowCounter:
    """The three executor-side steps of duplicate window detection, separated by shuffles."""

    width: int
    passes: int
    buckets: int

    def deal(
        self, share: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition the windows of pass number ``share`` into buckets.

        Windows that repeat within a block are detected in any bucket they share, so they go to a salted bucket.
        One copy also goes to the primary (unsalted) bucket, unless the window also repeated in the previous block,
        in which case a copy has already been sent.
        """
        sent_hashes = np.empty(0, np.uint64)
        for windows, primary_buckets in self._windows(share, batches):
            is_first, is_repeated = _flag_hash_runs(windows["hash"])
            representatives = windows[is_first & is_repeated]
            salted_buckets = self._bucket_of(
                representatives["hash"] + _hash_documents(representatives["place"])
            )
            send_to_primary = is_first.copy()
            send_to_primary[is_first & is_repeated] = ~np.isin(
                representatives["hash"], sent_hashes, assume_unique=True
            )
            sent_hashes = representatives["hash"]
            yield _pack_records(
                windows.take(
                    np.concatenate(
                        [np.flatnonzero(send_to_primary), np.flatnonzero(is_repeated)]
                    )
                ),
                np.concatenate(
                    [
                        primary_buckets[send_to_primary],
                        salted_buckets[np.cumsum(is_first[is_repeated]) - 1],
                    ]
                ),
            )

    def keep_repeated(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find a bucket's repeated windows and partition their positions by document.

        The only state carried between chunks is the windows seen once and the hashes of repeated windows.
        """
        seen_once = np.empty(0, _WINDOW_DTYPE)
        repeated_hashes = np.empty(0, np.uint64)
        for chunk in _unpack_in_chunks(batches):
            windows = np.concatenate([seen_once, chunk]) if len(seen_once) else chunk
            order = np.argsort(windows["hash"])
            hashes = windows["hash"][order]
            (is_first, is_repeated), is_known_repeat = _flag_hash_runs(hashes), np.isin(
                hashes, repeated_hashes
            )
            repeated_hashes = np.concatenate(
                [repeated_hashes, hashes[is_first & is_repeated & ~is_known_repeat]]
            )
            seen_once = windows.take(order[~(is_repeated | is_known_repeat)])
            positions = windows["place"].take(
                np.sort(order[is_repeated | is_known_repeat])
            )
            yield _pack_records(positions, self._bucket_of(_hash_documents(positions)))

    def merge(self, table: pa.Table) -> pa.Table:
        """Merge each document's overlapping or adjacent windows into intervals."""
        positions = _unpack_records(table, _POSITION_DTYPE)
        positions = positions.take(
            np.lexsort((positions["start"], positions["digest"], positions["id"]))
        )
        starts = positions["start"]
        is_new_doc = flag_run_starts(positions["id"]) | flag_run_starts(
            positions["digest"]
        )
        is_new_interval = is_new_doc | (
            np.diff(starts, prepend=starts[:1]) > self.width
        )
        offsets = np.append(
            np.flatnonzero(is_new_doc[is_new_interval]), is_new_interval.sum()
        )
        intervals = build_struct_lists(
            offsets,
            start=starts[is_new_interval],
            end=starts[np.roll(is_new_interval, -1)] + self.width,
        )
        doc_keys = {name: positions[name][is_new_doc] for name in ("id", "digest")}
        return pa.table({**doc_keys, "intervals": intervals})

    def _windows(
        self, share: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block's windows for pass number ``share``, sorted by hash, along with their primary buckets."""
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"], _COMBINE_BYTES):
                words = block.words()
                word_hashes = block.hashes(words)
                text_indices, starts = enumerate_groups(
                    np.maximum(words.counts - self.width + 1, 0)
                )
                word_offsets = words.bounds[text_indices] + starts
                primary_buckets = self._bucket_of(
                    rolling_hashes(word_hashes, word_offsets, self.width, _DEALING_BASE)
                )
                selected = np.flatnonzero(primary_buckets % self.passes == share)
                hashes = rolling_hashes(
                    word_hashes, word_offsets[selected], self.width, _COUNTING_BASE
                )
                order = np.argsort(hashes)
                selected = selected[order]
                windows = np.empty(len(selected), _WINDOW_DTYPE)
                windows["hash"], windows["place"]["start"] = (
                    hashes[order],
                    starts[selected],
                )
                for name in ("id", "digest"):
                    windows["place"][name] = batch[name].to_numpy()[row_slice][
                        text_indices[selected]
                    ]
                yield windows, primary_buckets[selected]

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (splitmix64(hashes) % np.uint64(self.buckets)).view(np.int64)


def _hash_documents(positions: np.ndarray) -> np.ndarray:
    return splitmix64(positions["id"]) + positions["digest"].astype(np.uint64)


def _flag_hash_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted hashes: first occurrences, and values that occur more than once."""
    is_first = flag_run_starts(hashes)
    return is_first, ~(is_first & np.roll(is_first, -1))


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, sorted by id for better compression."""
    positions = records if records.dtype == _POSITION_DTYPE else records["place"]
    order = np.lexsort((positions["id"], buckets))
    bucket_starts = np.flatnonzero(flag_run_starts(buckets[order]))
    packed = [
        part.tobytes() for part in np.split(records.take(order), bucket_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order][bucket_starts],
            "records": pa.array(packed, pa.binary()),
        }
    )


def _unpack_records(table: pa.Table, record: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(payload.as_buffer() for payload in table["records"]), record
    )


def _unpack_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch["records"].nbytes
        if buffered_bytes >= _WINDOWS_AT_ONCE * _WINDOW_DTYPE.itemsize:
            yield _unpack_records(pa.Table.from_batches(buffered), _WINDOW_DTYPE)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _unpack_records(pa.Table.from_batches(buffered), _WINDOW_DTYPE)


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> Iterator[Columns]:
    for row_slice, block in iter_text_blocks(texts):
        words = block.words()
        text_indices, _ = enumerate_groups(
            pc.list_value_length(intervals[row_slice]).to_numpy()
        )
        start_word, end_word = (
            field.to_numpy() + words.bounds[text_indices]
            for field in intervals[row_slice].flatten().flatten()
        )
        line_feeds = block.offsets[1:] - 1
        start_byte = words.starts[start_word]
        end_byte = np.minimum(
            np.append(words.starts, len(block.data))[end_word], line_feeds[text_indices]
        )

        deltas = np.zeros(len(block.data), np.int8)
        deltas[start_byte], deltas[end_byte] = 1, -1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[line_feeds] = False
        lengths = (
            np.diff(block.offsets)
            - 1
            - np.bincount(text_indices, end_byte - start_byte, len(block)).astype(
                np.int64
            )
        )
        buffers = pa.py_buffer(
            counts_to_offsets(lengths).astype(np.int32)
        ), pa.py_buffer(block.data[keep_mask])
        yield {
            "text": pc.if_else(
                texts[row_slice].is_valid(),
                pa.StringArray.from_buffers(len(block), *buffers),
                None,
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(
                text_indices, end_word - start_word, len(block)
            ).astype(np.int64),
        }

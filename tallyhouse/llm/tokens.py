"""Exact token counting, with caching to avoid most tokenizer calls.

A tokenizer encodes each pre-token independently, and a small set of pre-tokens covers nearly all of a corpus.
Texts are therefore split at pre-token boundaries, and each piece is looked up in two tiers: a broadcast table of
frequent pieces, then a worker-local cache. Only pieces that miss both are encoded. Pre-tokens are never shuffled.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.documents import with_result_columns
from tallyhouse.llm.tasks import Columns, with_arrow_columns, distribute_library
from tallyhouse.llm.textblocks import (
    DIGIT,
    SPACE,
    Spans,
    TextBlock,
    iter_text_blocks,
    top_bits,
)

SAMPLE_DOCUMENTS = 8_000

_TABLE_BITS, _CACHE_BITS = 20, 22
_SAMPLE_TASKS = 4
_MAX_CACHED_TOKEN_COUNT = np.iinfo(np.uint8).max
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_PROBE_TEXT = "It's 12, isn't it?  Yes:\n\n\tnaïve x2.  The end.\r\n"


class TokenCountCache:
    """A direct-mapped cache from piece hashes to token counts, using nine bytes per slot."""

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._hashes = np.zeros(1 << bits, np.uint64)
        self._lengths = np.zeros(1 << bits, np.uint8)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cached token count for each hash, or -1 on a cache miss."""
        slots = top_bits(hashes, self._bits)
        return np.where(
            self._hashes[slots] == hashes, self._lengths[slots].astype(np.int64), -1
        )

    def put(self, hashes: np.ndarray, token_counts: np.ndarray) -> None:
        """Store token counts, evicting existing entries. If new entries collide on a slot, the first is stored."""
        cacheable = np.flatnonzero(token_counts <= _MAX_CACHED_TOKEN_COUNT)
        slots, first_indices = np.unique(
            top_bits(hashes[cacheable], self._bits), return_index=True
        )
        self._hashes[slots], self._lengths[slots] = (
            hashes[cacheable[first_indices]],
            token_counts[cacheable[first_indices]],
        )


@dataclass
class _TokenCounter(ABC):
    """Base class for broadcast token counters. Each worker reuses its copy, tokenizer and cache across tasks."""

    definition: bytes
    frequent: TokenCountCache = field(
        default_factory=lambda: TokenCountCache(_TABLE_BITS)
    )

    @cached_property
    def _cache(self) -> TokenCountCache:
        return TokenCountCache(_CACHE_BITS)

    @abstractmethod
    def encode(self, texts: list[str]) -> np.ndarray:
        """Run the tokenizer and return the token count of each text."""

    @abstractmethod
    def pieces(self, block: TextBlock) -> Spans:
        """Split the texts at guaranteed pre-token boundaries."""

    def has_independent_pieces(self) -> bool:
        """Check that the per-piece token counts of a probe text sum to the token count of the whole text."""
        block = TextBlock(pa.array([_PROBE_TEXT]))
        pieces = self.pieces(block)
        return (
            self.lengths(block, pieces, block.hashes(pieces)).sum()
            == self.encode([_PROBE_TEXT])[0]
        )

    def lengths(
        self, block: TextBlock, pieces: Spans, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each piece, encoding only cache misses."""
        token_counts = self.frequent.get(hashes)
        table_misses = np.flatnonzero(token_counts < 0)
        token_counts[table_misses] = self._cache.get(hashes[table_misses])
        cache_misses = table_misses[token_counts[table_misses] < 0]
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        byte_ranges = zip(
            pieces.starts[cache_misses[first_indices]].tolist(),
            pieces.ends[cache_misses[first_indices]].tolist(),
        )
        new_counts = self.encode(
            [block.bytes[start:end].decode() for start, end in byte_ranges]
        )
        self._cache.put(new_hashes, new_counts)
        token_counts[cache_misses] = new_counts[inverse]
        return token_counts


class _JsonTokenCounter(_TokenCounter):
    """Token counter backed by a Hugging Face ``tokenizers`` JSON file."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(
            map(
                len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ),
            np.int64,
        )

    def pieces(self, block: TextBlock) -> Spans:
        """Split before whitespace, and between an ASCII word and punctuation."""
        data, char_classes = block.data, block.kinds
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = _IS_WHITESPACE.take(data[1:]) & (char_classes[:-1] != SPACE)
        is_boundary[1:] |= (
            _IS_PUNCTUATION.take(data[1:])
            & (char_classes[:-1] >= DIGIT)
            & (data[:-1] < 0x80)
        )
        added_line_feeds = block.offsets[1:] - 1
        is_boundary[block.offsets[:-1]] = is_boundary[added_line_feeds] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_indices = np.delete(
            np.arange(len(boundaries)), np.searchsorted(boundaries, added_line_feeds)
        )
        return block.spans(boundaries[piece_indices], boundaries[piece_indices + 1])


class _SentencePieceTokenCounter(_TokenCounter):
    """Token counter backed by a ``sentencepiece`` model."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition, num_threads=1)

    def encode(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self._model.encode(texts)), np.int64)

    def pieces(self, block: TextBlock) -> Spans:
        """Split on the first space between words and drop it, since the model prepends one to every non-empty text."""
        starts = block.offsets[:-1]
        ends = block.offsets[1:] - 1
        is_boundary = block.data == ord(" ")
        previous_bytes = np.roll(block.data, 1)
        is_boundary &= (previous_bytes != ord(" ")) & (
            previous_bytes != _SPACE_MARK.encode()[-1]
        )
        is_boundary[starts] = is_boundary[ends - 1] = False
        spaces = np.flatnonzero(is_boundary)
        return block.spans(
            np.sort(np.append(starts, spaces + 1)), np.sort(np.append(ends, spaces))
        )

    def has_independent_pieces(self) -> bool:
        vocabulary = map(self._model.id_to_piece, range(len(self._model)))
        has_multiword_tokens = any(
            _SPACE_MARK in token.lstrip(_SPACE_MARK) for token in vocabulary
        )
        return not has_multiword_tokens and super().has_independent_pieces()


def count_tokens(
    docs: DataFrame, tokenizer_file: str, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns. Token counts match running the tokenizer on the full ``text``.

    ``tokenizer_file`` is read on the driver. It is loaded with ``sentencepiece`` if it ends in ``.model``, and with
    ``tokenizers`` otherwise. No special tokens are added, and any that appear in a text are handled by that library.
    Tokenizers whose tokens cross word boundaries are rejected. Frequent pieces are estimated from about
    ``sample_size`` rows, which only affects performance.

    All rows are returned, including duplicates. Null texts are treated as empty.
    """
    counter_cls = (
        _SentencePieceTokenCounter
        if tokenizer_file.endswith(".model")
        else _JsonTokenCounter
    )
    counter = counter_cls(Path(tokenizer_file).read_bytes())
    # Validate on a separate instance to keep the lazily created tokenizer and cache out of the broadcast.
    if not counter_cls(counter.definition).has_independent_pieces():
        raise ValueError(
            f"The tokenizer in {tokenizer_file} does not encode words independently of each other"
        )
    counter.frequent.put(*_find_frequent_pieces(docs, counter, sample_size))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch_tokens(texts: pa.Array) -> Iterator[Columns]:
        for _, block in iter_text_blocks(texts):
            pieces = broadcast_counter.value.pieces(block)
            token_counts = broadcast_counter.value.lengths(
                block, pieces, block.hashes(pieces)
            )
            yield {
                "n_tokens": np.bincount(pieces.owners, token_counts, len(block)).astype(
                    np.int64
                )
            }

    with_byte_counts = with_result_columns(
        docs, {"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")}
    )
    return with_arrow_columns(with_byte_counts, count_batch_tokens, "n_tokens long")


def _find_frequent_pieces(
    docs: DataFrame, counter: _TokenCounter, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and token counts of the pieces in a sample, most frequent first.

    Each task's output is bounded by the size of the lookup table.
    """
    distribute_library(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    sample = sample.select(F.make_valid_utf8("text").alias("text")).repartition(
        _SAMPLE_TASKS
    )
    top_pieces = _merge_top_counts(
        [
            sample.mapInArrow(
                partial(_count_pieces, broadcast_counter),
                "hash long, length long, count long",
            ).toArrow()
        ]
    )
    broadcast_counter.destroy()
    return (
        top_pieces["hash"].to_numpy().view(np.uint64),
        top_pieces["length"].to_numpy(),
    )


def _count_pieces(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for batch in batches:
        for _, block in iter_text_blocks(batch["text"]):
            pieces = shared.value.pieces(block)
            hashes = block.hashes(pieces)
            token_counts = shared.value.lengths(block, pieces, hashes)
            occurrences = pa.table(
                {
                    "hash": hashes.view(np.int64),
                    "length": token_counts,
                    "count": np.ones_like(token_counts),
                }
            )
            partial_counts = [_merge_top_counts([*partial_counts, occurrences])]
    for table in partial_counts:
        yield from table.to_batches()


def _merge_top_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by(["hash", "length"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).sort_by(
        [("count", "descending")]
    )[: 1 << _TABLE_BITS - 1]

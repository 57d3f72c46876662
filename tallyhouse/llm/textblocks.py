"""Cutting and hashing many texts at once inside a task, without a Python object per word."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times the size of the text, so a task takes this much of it at a time.
BLOCK_BYTES = 1 << 19

SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)
_CHAR_CLASS_BY_CATEGORY = {"Z": SPACE, "N": DIGIT, "M": MARK, "L": LETTER}
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one. These are the steps and constants of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes as indexes into a table of ``2 ** bits`` places."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups of these sizes, its group and its place in the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def rolling_hashes(
    tokens: np.ndarray, firsts: np.ndarray, widths: np.ndarray | int, base: int
) -> np.ndarray:
    """Rabin-Karp hashes of the windows of token hashes that begin at ``firsts``, for an odd ``base``.

    Each is a polynomial in the base modulo 2 ** 64, read off prefix sums in constant time.
    """
    powers = np.cumprod(np.full(len(tokens) + 1, base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64))
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=sums[1:])
    ends = firsts + widths
    return (sums[ends] - sums[firsts]) * powers[ends]


@cache
def _build_char_class_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    kinds = (
        (
            SPACE
            if c.isspace()
            else _CHAR_CLASS_BY_CATEGORY.get(unicodedata.category(c)[0], SYMBOL)
        )
        for c in characters
    )
    return np.fromiter(kinds, np.uint8)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of a `TextBlock` in reading order. Those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text of each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBlock:
    """Texts as one array of UTF-8 bytes, each followed by a line feed. A null text is an empty one."""

    def __init__(self, texts: pa.Array) -> None:
        ended = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = ended.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(ended) + 1).astype(np.int64)
        self.bytes = data.slice(0, int(self.offsets[-1])).to_pybytes()
        self.data = np.frombuffer(self.bytes, np.uint8)
        self._eight_from = np.ndarray(
            len(self.bytes) + 1, "<u8", self.bytes + bytes(8), strides=(1,)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def kinds(self) -> np.ndarray:
        """For each byte, whether its character is a `SPACE`, `SYMBOL`, `DIGIT`, `MARK` or `LETTER` in Unicode."""
        kinds = _build_char_class_table().take(self.data)
        wide = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[wide].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        kinds[wide] = np.repeat(_build_char_class_table()[code_points], widths)
        return kinds

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group ascending byte ranges by the text in which they begin."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, chosen: np.ndarray) -> Spans:
        """The longest runs of chosen bytes. No line feed may be chosen."""
        edges = np.flatnonzero(np.diff(chosen, prepend=False))
        return self.spans(edges[::2], edges[1::2])

    def words(self) -> Spans:
        """What stands between ASCII white space."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Up to eight bytes from each start, as one integer."""
        return self._eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of all the bytes of each span."""
        lengths = spans.ends - spans.starts
        hashes = splitmix64(self.leading_bytes(spans.starts, lengths))
        long = np.flatnonzero(lengths > 8)
        owners, places = enumerate_groups((lengths[long] - 1) // 8)
        skipped = 8 * (places + 1)
        further = self.leading_bytes(
            spans.starts[long][owners] + skipped, lengths[long][owners] - skipped
        )
        np.add.at(hashes, long[owners], splitmix64(further + splitmix64(skipped)))
        return splitmix64(hashes + lengths.view(np.uint64))


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Consecutive rows and their `TextBlock`, of about ``size`` bytes. No text is ever cut."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    firsts = np.flatnonzero(
        flag_run_starts(counts_to_offsets(lengths)[:-1] // size)
    ).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(texts)]):
        yield slice(first, end), TextBlock(texts[first:end])

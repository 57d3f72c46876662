"""The one step of transfer assignment that depends on its own earlier results, run inside tasks.

It sees no postings, only lots: counts of postings that are next to each other in rank and share their
source, side and day.
"""

import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, product
from operator import attrgetter

import pyarrow as pa
from pyspark import cloudpickle

# Send this module along with the tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALLOCATIONS_SCHEMA = (
    "arena string, debit_place long, credit_place long, size long, credit_end long"
)
# Larger deals are cut up, so that many tasks share the work of turning them into pairs.
_MAX_ALLOCATION_SIZE = 10_000
_BATCH_ROWS = 10_000


@dataclass
class Lot:
    """``size`` free postings, the first of which has rank ``place`` on its side of the arena.

    A lot that ``is_fence`` stands in for lots that the task was not given, and cannot be dealt.
    """

    arena: str
    is_debit: bool
    source_id: int | None
    day: int
    place: int
    size: int
    is_fence: bool = False

    def use(self, size: int) -> None:
        """Take the first postings out of the lot."""
        self.place += size
        self.size -= size


class _CreditQueue:
    """One day's credit lots in rank order, in blocks so that a whole source is skipped in one step."""

    def __init__(self) -> None:
        self._blocks: deque[deque[Lot]] = deque()

    def add(self, lot: Lot) -> None:
        if not self._blocks or self._blocks[-1][0].source_id != lot.source_id:
            self._blocks.append(deque())
        self._blocks[-1].append(lot)

    def first_not_of(self, source_id: int) -> Lot | None:
        """The first lot that has free postings and belongs to another source."""
        index = 0
        while index < len(self._blocks):
            block = self._blocks[index]
            if not block:
                del self._blocks[index]
            elif block[0].size == 0:
                block.popleft()
            elif block[0].source_id == source_id:
                index += 1
            else:
                return block[0]
        return None


def _allocate_match_group(
    lots: Iterable[Lot], distances: Sequence[int]
) -> Iterator[tuple]:
    debits, queues = [], defaultdict(_CreditQueue)
    for lot in lots:
        if lot.is_debit:
            debits.append(lot)
        else:
            queues[lot.day].add(lot)

    for distance, debit in product(distances, debits):
        while debit.size:
            offers = (
                queues[day].first_not_of(debit.source_id)
                for day in (debit.day - distance, debit.day + distance)
            )
            credit = min(filter(None, offers), key=attrgetter("place"), default=None)
            if debit.is_fence or (credit and credit.is_fence):
                yield debit.arena, debit.place, 0, 0, 0
                return
            if credit is None:
                break
            size = min(debit.size, credit.size, _MAX_ALLOCATION_SIZE)
            yield debit.arena, debit.place, credit.place, size, credit.place + credit.size
            debit.use(size)
            credit.use(size)


def deal_lots(
    batches: Iterator[pa.RecordBatch], distances: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: match lots, sorted by arena and place, at each of the distances in turn.

    A deal pairs ``size`` debits with as many credits, from the given places on; their lot ends at ``credit_end``.
    A deal of size 0 says that dealing reached a fence, and has to be resumed at its ``debit_place``.
    """
    lots = (Lot(**row) for batch in batches for row in batch.to_pylist())
    deals = chain.from_iterable(
        _allocate_match_group(arena, distances)
        for _, arena in groupby(lots, attrgetter("arena"))
    )
    while rows := list(islice(deals, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows)), names=ALLOCATIONS_SCHEMA.split()[::2])

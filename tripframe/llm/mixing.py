"""Interleaving sources to target weights by a fair block schedule."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.lineage import with_rank

_BATCH = 1 << 16


def whole_weights(weights: list[float], period: int) -> list[int]:
    """Blocks per period for each weight: proportional, by largest remainder, but one at least."""
    exact = [w / sum(weights) * period for w in weights]
    blocks = [max(1, int(x)) for x in exact]
    short = sorted(range(len(weights)), key=lambda i: (blocks[i] - exact[i], i))
    for i in short[:max(period - sum(blocks), 0)]:
        blocks[i] += 1
    return blocks


def block_slots(blocks: list[int], sizes: list[int] | None = None,
                now: int = 0, done: list[int] | None = None) -> Iterator[tuple[int, int, int]]:
    """(source, nth block, slot) of ``sizes`` blocks of each source, or of one period, earliest deadline first.

    Block ``i`` of a source with ``n`` of the period's ``q`` slots is released
    at slot ``i*q/n`` and due by slot ``(i+1)*q/n``. One block runs per slot.
    All deadlines hold, so after any number of slots every source that has not
    run out is less than one block off its share. Slots in which nothing is
    left to run are passed over. The schedule can be taken up at slot ``now``
    from the number of blocks that each source has ``done`` by then.
    """
    q, sizes = sum(blocks), sizes or blocks
    waiting = [(nth * q // blocks[s], s, nth) for s, nth in enumerate(done or [0] * len(sizes)) if nth < sizes[s]]
    heapq.heapify(waiting)
    due: list[tuple[int, int, int]] = []
    while waiting or due:
        if not due:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, source, nth = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(nth + 1) * q // blocks[source]), source, nth))
            if nth + 1 < sizes[source]:
                heapq.heappush(waiting, ((nth + 1) * q // blocks[source], source, nth + 1))
        _, source, nth = heapq.heappop(due)
        yield source, nth, now
        now += 1


def stretch_starts(blocks: list[int], sizes: list[int], length: int) -> Iterator[tuple[int, list[int]]]:
    """Where every ``length``-th block of the schedule runs: its slot and the blocks done by then."""
    done = [0] * len(sizes)
    for at, (source, nth, slot) in enumerate(block_slots(blocks, sizes)):
        if at % length == 0:
            yield slot, list(done)
        done[source] = nth + 1


def schedule(spark: SparkSession, names: list[str | None], blocks: list[int], sizes: list[int],
             stretches: int = 1000) -> DataFrame:
    """The slots of all blocks: ``name, nth, slot``.

    Only the starts of at most ``stretches`` stretches are gathered first, one
    number per source each; tasks then work out the blocks between them.
    """
    length = max(-(-sum(sizes) // stretches), 1)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slot, done in zip(batch["slot"], batch["done"]):
                rest = itertools.islice(block_slots(blocks, sizes, int(slot), [int(n) for n in done]), length)
                while rows := list(itertools.islice(rest, _BATCH)):
                    yield pd.DataFrame([(names[s], nth, at) for s, nth, at in rows], columns=["name", "nth", "slot"])

    starts = spark.createDataFrame(list(stretch_starts(blocks, sizes, length)), "slot long, done array<long>")
    return starts.mapInPandas(fill, "name string, nth long, slot long")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = 0.7, block_rows: int = 16,
        period: int = 1 << 40, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Order all documents so that sources alternate by their target weights.

    Without ``weights`` a source's weight is its number of rows to the power
    ``temper``, which raises small sources. Weights are exact to one part in
    ``period``; a source missing from ``weights`` gets that one part, so it
    comes when the others have run out or nearly so. A source that has run out
    leaves its slots to the others, which keep their proportions; no document
    is dropped or repeated. The driver steps through the schedule once but keeps
    only a bounded number of its states; the blocks' slots are worked out by tasks.

    Returns one row per input row: the id, ``source``, ``block`` (of the source),
    ``slot`` and ``position`` from 0 in the mix. Within a source the order is a
    hash of the id and ``seed``. Rows without a source form a source of their own.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    sizes = {row["source"]: row["count"] for row in rows.groupBy("source").count().collect()}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    if weights is None:
        wanted = [float(sizes[name]) ** temper for name in names]
    else:
        wanted = [max(float(weights.get(name, 0.0)), 0.0) for name in names]
        wanted = wanted if sum(wanted) else [1.0] * len(names)
    blocks = whole_weights(wanted, period) if names else []
    slots = schedule(docs.sparkSession, names, blocks, [-(-sizes[name] // block_rows) for name in names])

    shuffled = [F.xxhash64(F.lit(seed), "id"), F.col("id")]
    placed = (with_rank(rows, F.col("source"), shuffled, "place")
              .withColumn("block", F.floor(F.col("place") / block_rows)))
    # Spark cannot tell how many rows the tasks make of the few starts, so it must not broadcast them.
    slotted = placed.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("nth")))
    ordered = with_rank(slotted.select("id", "source", "block", "slot", "place"), F.lit(0),
                        [F.col("slot"), F.col("place"), F.col("id")], "position")
    return ordered.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "slot", "position")

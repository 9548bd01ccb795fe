"""Stretches of words that repeat with a fixed period, found with suffix trees.

Every run holds a Lyndon word as its repeated part: one that starts at some
word and ends where the next smaller suffix begins, in the usual or the
reversed order of words. So each position gives two candidates. Each is
extended to the right by the longest common prefix of two suffixes, looked up
in a suffix tree of the words, and to the left likewise in a tree of the
reversed words.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)


def range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first..last]`` for each pair of bounds, both included.

    Each answer takes two look-ups in a table of the minima over stretches of
    a power of two. Only one such table exists at a time.
    """
    level = np.frexp(last - first + 1)[1] - 1
    found = np.empty(len(first), values.dtype)
    for power in range(int(level.max(initial=0)) + 1):
        width = 1 << power
        here = np.flatnonzero(level == power)
        found[here] = np.minimum(values[first[here]], values[last[here] - width + 1])
        values = np.minimum(values[:-width], values[width:])
    return found


class SuffixTree:
    """Suffix tree of a sequence of positive numbers, built in one pass from the left.

    ``place`` gives each suffix's place in a tour of the tree that enters the
    smaller branches first, so it also orders the suffixes; the empty suffix
    is the last one and comes first.
    """

    def __init__(self, words: np.ndarray):
        symbols, kinds = [*words.tolist(), 0], int(words.max(initial=0)) + 1
        begin, stop, link, depth = array("q", [0]), array("q", [0]), array("q", [0]), array("q", [0])
        end = len(symbols)
        children: dict[int, int] = {}
        leaves = array("q")

        def add(at: int, until: int, size: int) -> int:
            begin.append(at)
            stop.append(until)
            link.append(0)
            depth.append(size)
            return len(begin) - 1

        node = edge = matched = pending = 0
        for at, symbol in enumerate(symbols):
            pending += 1
            unlinked = 0
            while pending:
                if not matched:
                    edge = at
                key = node * kinds + symbols[edge]
                child = children.get(key)
                if child is None:
                    children[key] = add(at, end, end - at + pending - 1)
                    leaves.append(len(begin) - 1)
                    split = node
                else:
                    size = stop[child] - begin[child]
                    if matched >= size:
                        node, edge, matched = child, edge + size, matched - size
                        continue
                    middle = begin[child] + matched
                    if symbols[middle] == symbol:
                        matched += 1
                        link[unlinked] = node if unlinked else 0
                        break
                    children[key] = split = add(begin[child], middle, pending - 1)
                    children[split * kinds + symbol] = add(at, end, end - at + pending - 1)
                    leaves.append(len(begin) - 1)
                    begin[child] = middle
                    children[split * kinds + symbols[middle]] = child
                if unlinked:
                    link[unlinked] = split
                unlinked = split
                pending -= 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
                    edge = at - pending + 1
        self._tour(children, kinds, np.array(depth), np.array(leaves))

    def _tour(self, children: dict[int, int], kinds: int, depth: np.ndarray, leaves: np.ndarray) -> None:
        keys = np.fromiter(children.keys(), np.int64, len(children))
        below = np.fromiter(children.values(), np.int64, len(children))
        children.clear()
        order = np.argsort(-keys)
        keys, below = keys[order], below[order]
        parent = np.zeros(len(depth), np.int64)
        parent[below] = keys // kinds
        until = np.searchsorted(-(keys // kinds), -np.arange(len(depth)), side="right").tolist()
        since = np.searchsorted(-(keys // kinds), -np.arange(len(depth)), side="left").tolist()
        following, entered, waiting = below.tolist(), array("q"), [0]
        while waiting:
            node = waiting.pop()
            entered.append(node)
            waiting += following[since[node]:until[node]]
        tour = np.array(entered)
        places = np.empty(len(depth), np.int64)
        places[tour] = np.arange(len(tour))
        self.place = places[leaves]
        self._above = depth[parent[tour]]

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many numbers the suffixes at two different positions share at their start:
        the depth of the lowest branch above both, the least depth between them on the tour."""
        first, last = self.place[one], self.place[other]
        return range_min(self._above, np.minimum(first, last) + 1, np.maximum(first, last))


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each position the next one with a smaller rank, or -1."""
    found, open_ones = np.full(len(ranks), -1), []
    for at, rank in enumerate(ranks):
        while open_ones and ranks[open_ones[-1]] > rank:
            found[open_ones.pop()] = at
        open_ones.append(at)
    return found


def _tree_runs(words: np.ndarray, min_length: int) -> np.ndarray:
    n = len(words)
    ahead = SuffixTree(words)
    left = np.tile(np.arange(n), 2)
    right = np.concatenate([_next_smaller(ahead.place.tolist())[:n], _next_smaller((-ahead.place).tolist())[:n]])
    real = (right >= 0) & (right < n)
    left, right = left[real], right[real]
    period = right - left
    end = right + ahead.common(left, right)
    del ahead
    start = left.copy()
    inner = np.flatnonzero(left > 0)
    start[inner] -= SuffixTree(words[::-1]).common(n - left[inner], n - right[inner])
    long_enough = end - start >= np.maximum(2 * period, min_length)
    return np.unique(np.stack([start, end - start, period], axis=1)[long_enough], axis=0)


def _repeating_parts(words: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches outside which no run can lie.

    A run's first and last copy overlap or touch, and each is at least half of
    ``min_length`` words, so each of its words lies in such a group of words
    that occurs twice. Stretches are cut again until nothing more falls away.
    """
    group = max(1, (min_length + 1) // 2)
    spread = (words.astype(np.uint64) + np.uint64(1)) * _BASE
    spread ^= spread >> np.uint64(29)
    open_parts = [(0, len(words))]
    while open_parts:
        low, high = open_parts.pop()
        n = high - low - group + 1
        if high - low < min_length or n < 2:
            continue
        hashes = np.zeros(n, np.uint64)
        for shift in range(group):
            hashes = hashes * _BASE + spread[low + shift:low + shift + n]
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        change = np.zeros(high - low + 1, np.int64)
        change[:n] += repeated
        change[group:] -= repeated
        covered = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
        edges = (low + np.flatnonzero(covered[1:] != covered[:-1])).reshape(-1, 2).tolist()
        if edges == [[low, high]]:
            yield low, high
        else:
            open_parts += map(tuple, edges)


def find_runs(words: np.ndarray, min_length: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start, then period."""
    found = [_tree_runs(np.unique(words[low:high], return_inverse=True)[1] + 1, min_length) + [low, 0, 0]
             for low, high in _repeating_parts(words, min_length)]
    rows = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _text_runs(text: str | None, min_length: int) -> tuple[np.ndarray, str]:
    words = (text or "").encode("utf-8", "replace").split()
    runs = find_runs(pd.factorize(np.array(words, dtype=object))[0], min_length) if words else np.empty((0, 3), np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change)[:-1] > 0
    kept = [word for word, drop in zip(words, dropped.tolist()) if not drop] if len(runs) else words
    return runs, b" ".join(kept).decode()


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find each text's periodic runs and leave one period of each.

    Words are parted by ASCII white space and numbered from 0. A run is a
    stretch of ``min_length`` words or more, and of two periods or more, in
    which words one period apart are equal and which no neighbouring word
    extends. Returns one row per input row: the id, ``runs`` (start, length and
    period of each, by start, then period) and ``collapsed``, the words joined by one
    space without those that follow the first period of a run. Null and empty
    texts have no runs and an empty ``collapsed``; null and repeated ids keep
    their rows. Other columns are ignored.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [_text_runs(text, min_length) for text in texts]
            yield pd.DataFrame({
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs.tolist()] for runs, _ in rows],
                "collapsed": [collapsed for _, collapsed in rows]})

    return docs.select(F.col(id_col), found(F.col(text_col)).alias("found")).select(id_col, "found.*")

"""Periodic runs of words, found by recompression.

A sequence of words is compressed step by step, alternating two kinds: runs of one
symbol become one symbol, then neighbouring pairs do.  Which pairs depends on the
symbols alone, so equal stretches are compressed alike apart from their ends.  The
result is a run-length grammar.  It answers how far two places agree, forwards or
backwards, by climbing while the symbols are equal and then descending to the first
difference: about as many steps as the grammar has levels.

A run with period ``p`` holds two places ``p`` apart on a grid whose mesh grows with
``p``, so over all periods the candidates add up like a harmonic series.  The grammar
tells how far each candidate extends.  Many texts share one grammar, with a mark
between them that no word equals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.executors import ship_package

# Shortest run in words, and how often its period must fit in it.
LEAST_WORDS, LEAST_REPEATS = 24, 3
# Words that share one grammar, and candidates extended at once.
CHUNK, AT_ONCE = 400_000, 1 << 18
RUNS = "array<struct<start: int, length: int, period: int>>"


class Level:
    """Symbols of one level and how the next level groups them.

    Places are gaps between symbols: gap ``g`` stands before symbol ``g``.  ``up``
    gives the next level's gap, or -1 inside a group; ``down`` leads back.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.up = symbols, None

    def group(self, starts: np.ndarray, runs: bool) -> None:
        size = len(self.symbols)
        self.down = np.r_[starts, size]
        self.up = np.full(size + 1, -1, np.int32)
        self.up[self.down] = np.arange(len(self.down))
        if runs:
            self.cell = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(self.down))
        self.runs = runs


class Grammar:
    """A run-length grammar, built as far up as queries climb."""

    def __init__(self, symbols: np.ndarray):
        self.names = int(symbols.max(initial=0)) + 1
        self.levels = [Level(symbols.astype(np.int64))]

    def _build(self, depth: int) -> None:
        """Group the symbols of a level into those of the next one."""
        level = self.levels[depth]
        s = level.symbols
        if depth % 2 == 0:
            starts = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
            level.group(starts, True)
            length = np.diff(level.down)
            new = np.flatnonzero(length > 1)
            key = s[starts[new]] * (length.max() + 1) + length[new]
        else:
            # Each symbol is left or right by a hash that differs from level to level.
            right = ((s + depth) * np.int64(0x9E3779B97F4A7C1) >> 40 & 1).astype(bool)
            pairs, turned = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
            pairs = turned if turned.sum() > pairs.sum() else pairs
            starts = np.flatnonzero(np.r_[True, ~pairs])
            level.group(starts, False)
            new = np.flatnonzero(np.diff(level.down) > 1)
            key = s[starts[new]] * self.names + s[starts[new] + 1]
        above = s[starts]
        names, number = np.unique(key, return_inverse=True)
        above[new] = number + self.names
        self.names += len(names)
        self.levels.append(Level(above))

    def _agree(self, depth: int, a: np.ndarray, b: np.ndarray, way: int, climb: bool) -> np.ndarray:
        """Move the places on past equal symbols of one level, in place.

        Climbing queries stop where both places can go up; ``climb`` off moves on to
        the first difference.  Returns which queries ended at equal symbols.
        """
        level, behind = self.levels[depth], -(way < 0)
        s, equal = level.symbols, np.zeros(len(a), bool)
        todo = np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            same = s[x + behind] == s[y + behind]
            todo, x, y = todo[same], x[same], y[same]
            if climb:
                high = (level.up[x] >= 0) & (level.up[y] >= 0)
                equal[todo[high]] = True
                todo, x, y = todo[~high], x[~high], y[~high]
            if level.runs:
                end = level.down[level.cell[np.stack([x, y]) + behind] + (way > 0)]
                step = np.abs(end - np.stack([x, y])).min(axis=0) * way
            else:
                step = way
            a[todo], b[todo] = x + step, y + step
        return equal

    def extend(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many symbols agree from gaps ``a`` and ``b`` on, forwards (``way`` 1) or
        backwards (-1).  A difference must lie ahead of every query."""
        start, depth, stopped = a, 0, []
        query, a, b = np.arange(len(a)), a.copy(), b.copy()
        while len(query):
            if self.levels[depth].up is None:
                self._build(depth)
            climbs = self._agree(depth, a, b, way, True)
            stopped.append((query[~climbs], a[~climbs], b[~climbs]))
            up = self.levels[depth].up
            query, a, b = query[climbs], up[a[climbs]], up[b[climbs]]
            depth += 1
        for depth in range(len(stopped) - 1, -1, -1):
            if len(query):
                down = self.levels[depth].down
                a, b = down[a], down[b]
                self._agree(depth, a, b, way, False)
            query, a, b = (np.concatenate(x) for x in zip((query, a, b), stopped[depth]))
        reach = np.empty(len(start), np.int64)
        reach[query] = a
        return np.abs(reach - start)


def _candidates(words: np.ndarray, text: np.ndarray, sizes: np.ndarray):
    """Places ``(at, period)`` whose words agree a period apart, in blocks.

    ``sizes`` are the texts' lengths, longest first, so the texts that can hold a
    period's runs come first in ``words``.
    """
    ends = np.cumsum(sizes + 1)
    places, periods, held = [], [], 0
    for period in range(1, int(sizes[0]) // LEAST_REPEATS + 1):
        least = max(LEAST_WORDS, LEAST_REPEATS * period)
        fitting = np.searchsorted(-sizes, -least, "right")
        if not fitting:
            break
        at = np.arange(1, ends[fitting - 1] - period, least - period)
        at = at[(words[at] == words[at + period]) & (text[at] == text[at + period])]
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held >= AT_ONCE:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def periodic_runs(texts: list[list]) -> list[np.ndarray]:
    """``(start, length, period)`` rows of the runs in each list of words, by start.

    A run can't be extended without breaking its period, which is the smallest it
    has.  It is at least LEAST_WORDS long and LEAST_REPEATS periods.
    """
    found = [np.empty((0, 3), np.int64) for _ in texts]
    order = sorted((i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found
    number: dict = {}
    words = [0]
    for i in order:
        words += [number.setdefault(w, len(number) + 1) for w in texts[i]]
        words.append(0)
    words, sizes = np.array(words), np.array([len(texts[i]) for i in order])
    text = np.repeat(np.arange(len(order)), sizes + 1)
    text = np.r_[0, text]
    grammar, rows = Grammar(words), []
    for at, period in _candidates(words, text, sizes):
        end = at + period + grammar.extend(at, at + period, 1)
        start = at - grammar.extend(at, at + period, -1)
        run = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        rows.append(np.unique(np.stack([start, end, period])[:, run], axis=1))
    if rows:
        start, end, period = np.unique(np.concatenate(rows, axis=1), axis=1)
        # Multiples of a run's period give the same stretch again.
        first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
        start, end, period = start[first], end[first], period[first]
        owner, base = text[start], np.cumsum(sizes + 1) - sizes
        runs = np.stack([start - base[owner], end - start, period], axis=1)
        runs = runs[np.lexsort((period, start))]
        for k, own in zip(*np.unique(np.sort(owner), return_index=True)):
            found[order[k]] = runs[own : own + np.searchsorted(np.sort(owner)[own:], k, "right")]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with one period left of each run."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def find_runs(text: Column | str) -> Column:
    """``struct<runs, collapsed>`` of whole texts.

    ``runs`` lists start (word number), length and period of each periodic run, by
    start.  ``collapsed`` is the text with one period left of each, its words joined
    by single spaces.  Words end at ASCII white space.  Null and empty texts have no
    runs and collapse to the empty text.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed, held, size = [], [], [], 0

        def flush() -> None:
            for words, found in zip(held, periodic_runs(held)):
                runs.append(found)
                collapsed.append(collapse(words, found))

        for t in texts:
            held.append((t.as_py() or "").encode("utf-8").split())
            size += len(held[-1])
            if size >= CHUNK:
                flush()
                held, size = [], 0
        flush()
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        columns = np.concatenate([np.empty((0, 3), np.int64), *runs]).T.astype(np.int32)
        structs = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
        )

    return search(text)


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` (see ``find_runs``) for every row.

    Columns of these names are replaced; rows may repeat, and an empty table gives
    an empty result.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, find_runs("text").alias("_found")).select(*kept, "_found.*")

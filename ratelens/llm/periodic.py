"""Periodic runs of words: stretches that repeat one sequence at least four times in a row.

Any three neighbouring words in such a run occur in it three times or more. Texts are cut where a stretch has no such
words, until nothing changes. What is left is searched through suffix trees (Ukkonen) of the words and of their reversal: the
common extension of two places is the depth of their lowest common ancestor, read from the Euler tour by a
range minimum in constant time. Lyndon words between neighbouring smaller suffixes are the candidates for a run's
root; extended both ways, they give the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import on_columns, utf8

TIMES = 4
LEAST_WORDS = 6
#: Words per suffix tree; a longer stretch gets a tree of its own.
TREE_WORDS = 5_000
TEXT_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Suffix tree of ``symbols``, whose last one occurs nowhere else. All are below ``width``."""

    def __init__(self, symbols: list[int], width: int):
        self.width, n = width, len(symbols)
        #: Per node: the symbols on the edge to it, and the suffix that ends in it (-1 for inner nodes).
        self.start, self.stop, self.suffix = start, stop, suffix = [0] * 2 * n, [n] * 2 * n, [-1] * 2 * n
        stop[0] = 0
        self.child = child = {}
        link, nodes = [0] * 2 * n, 1
        at, edge, length, waiting = 0, 0, 0, 0
        for i, symbol in enumerate(symbols):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = i
                key = at * width + symbols[edge]
                if key in child:
                    below = child[key]
                    begin = start[below]
                    if length:
                        end = stop[below]
                        size = (end if end <= i else i + 1) - begin
                        if length >= size:
                            at, edge, length = below, edge + size, length - size
                            continue
                    middle = begin + length
                    if symbols[middle] == symbol:
                        link[last] = at
                        length += 1
                        break
                    child[key] = link[last] = last = nodes
                    child[nodes * width + symbols[middle]] = below
                    key = nodes * width + symbol
                    start[nodes], stop[nodes], start[below] = begin, middle, middle
                    nodes += 1
                else:
                    link[last] = at
                    last = 0
                child[key] = nodes
                start[nodes] = i
                waiting -= 1
                suffix[nodes] = i - waiting
                nodes += 1
                if at:
                    at = link[at]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the least depth that it meets between each and the one before."""
        parent, symbol = np.divmod(np.fromiter(self.child, np.int64, len(self.child)), self.width)
        order = np.lexsort((-symbol, parent))  # children go onto a stack, so the smallest comes last
        below = np.fromiter(self.child.values(), np.int64, len(self.child))[order].tolist()
        begin = np.searchsorted(parent[order], np.arange(len(self.start) + 1)).tolist()
        length = (np.array(self.stop) - np.array(self.start)).tolist()
        suffix, above = self.suffix, [0] * len(length)
        found, between, least, stack = [], [], 0, [0]
        while stack:
            node = stack.pop()
            depth = above[node]
            if depth < least:
                least = depth
            if suffix[node] >= 0:
                found.append(suffix[node])
                between.append(least)
                least = len(suffix)
            else:
                depth += length[node]
                children = below[begin[node]:begin[node + 1]]
                for child in children:
                    above[child] = depth
                stack += children
        return np.array(found), np.array(between)


class CommonExtension:
    """Length of the longest common prefix of any two suffixes, in constant time each."""

    def __init__(self, suffixes: np.ndarray, between: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [between.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(between):
            half, row = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _lyndon_words(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of Lyndon words: from each place to the next smaller suffix, and to each place from the last smaller one."""
    n = len(rank)
    before, after, open_ = [-1] * n, [n] * n, [0]
    for at in range(1, n):
        own = rank[at]
        while open_ and rank[open_[-1]] > own:
            after[open_.pop()] = at
        if open_:
            before[at] = open_[-1]
        open_.append(at)
    start, end = np.concatenate([[np.arange(n), after], [before, np.arange(n)]], axis=1)
    whole = (start >= 0) & (end < n)
    return start[whole], end[whole]


def runs_of(stretches: list[np.ndarray]) -> np.ndarray:
    """Start, length and period of the runs in ``stretches`` of word numbers; starts count all words before."""
    between = len(stretches) + 1
    # Separators are the smallest symbols, each occurs once, and one stands at either end.
    symbols = np.concatenate([np.append(i, s + between) for i, s in enumerate(stretches)] + [[between - 1]])
    width, n = int(symbols.max()) + 1, len(symbols)
    forward = CommonExtension(*SuffixTree(symbols.tolist(), width).tour())
    backward = CommonExtension(*SuffixTree(symbols[::-1].tolist(), width).tour())
    root, end = _lyndon_words(forward.rank.tolist())
    words = symbols[root] >= between
    root, period = root[words], (end - root)[words]
    left = backward(n - root, n - root - period)
    length = left + period + forward(root, root + period)
    enough = length >= np.maximum(LEAST_WORDS, TIMES * period)
    runs = np.unique(np.stack([root - left, length, period], axis=1)[enough], axis=0)
    runs[:, 0] -= np.cumsum(symbols < between)[runs[:, 0]]
    return runs


def _may_repeat(name: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that may lie in a run, and the stretch that each belongs to. Words that share a name do no harm."""
    at, group = np.arange(len(name)), text
    for _ in range(30):  # each round only removes more; runs survive any number
        if len(at) < LEAST_WORDS:
            return at[:0], group[:0]
        own = name[at]
        same, _ = pd.factorize(((own[:-2] * _MIX + own[1:-1]) * _MIX + own[2:]) * _MIX + group[2:].astype(np.uint64))
        often = (np.bincount(same)[same] >= TIMES - 1) & (group[:-2] == group[2:])
        covered = np.zeros(len(at), bool)
        for i in range(3):
            covered[i:len(at) - 2 + i] |= often
        at, group = at[covered], group[covered]
        group = np.cumsum((np.diff(at, prepend=-1) > 1) | (np.diff(group, prepend=-1) != 0))
        long = np.bincount(group, minlength=1)[group] >= LEAST_WORDS
        at, group = at[long], group[long]
        if covered.all() and long.all():
            break
    return at, group


def find_runs(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """For each text, given as its words: start, length and period of its runs, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    word = np.array([w for t in texts for w in t], object)
    name = pd.util.hash_array(word, categorize=False) if len(word) else np.empty(0, np.uint64)
    at, group = _may_repeat(name, np.repeat(np.arange(len(texts)), sizes))
    found = [np.empty((0, 3), np.int64)]
    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    tree_of = cuts[:-1] // TREE_WORDS
    for tree in np.unique(tree_of):
        own = np.flatnonzero(tree_of == tree)
        begin, end = cuts[own[0]], cuts[own[-1] + 1]
        number = pd.factorize(word[at[begin:end]])[0]
        runs = runs_of(np.split(number, cuts[own[1:]] - begin))
        runs[:, 0] = at[begin + runs[:, 0]]
        found.append(runs)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], np.append(starts, sizes.sum()))
    for start, a, b in zip(starts, bounds, bounds[1:]):
        yield runs[a:b] - [start, 0, 0]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that some run contains after its first period."""
    if not len(runs):
        return words
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return [word for word, repeats in zip(words, np.cumsum(edge).tolist()) if not repeats]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@on_columns("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
def periodic_runs(text: pa.Array) -> pa.Array:
    """``runs`` of each text, and the text ``collapsed``: the first period of each run stays, words are joined by a blank."""
    runs, collapsed, group, held = [], [], [], 0
    texts = utf8(text)
    for i, t in enumerate(texts):
        group.append(t.split())
        held += len(t)
        if held >= TEXT_BYTES or i == len(texts) - 1:
            for words, found in zip(group, find_runs(group)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                collapsed.append(b" ".join(collapse(words, found)))
            group, held = [], 0
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` text for every row of ``docs``.

    Words are separated by ASCII white space. A run has the smallest period, counted in words, at which it repeats;
    it is at least six words and four periods long and cannot be extended. Null and empty texts have none.
    """
    found = docs.select(F.col(id_col).alias("id"), periodic_runs(text_col).alias("found"))
    return found.select("id", "found.runs", "found.collapsed")


def run_report(found: DataFrame) -> DataFrame:
    """Number of runs per document, its longest one (ties: the first, then the shortest period), and digests."""
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    length, period = -best["rank"], best["period"]
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

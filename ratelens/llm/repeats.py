"""Repeated passages by recompression: remove words that an earlier document already has.

A text is rewritten in rounds. First runs of one word, then pairs of neighbouring symbols get names of
their own. A name is a fingerprint of what it stands for, so all documents use the same names without
exchanging a dictionary. Whether two neighbours merge depends on these two alone; equal passages
therefore hold equal symbols, except near their ends, and each symbol knows the words it depends on.

Every window of 13 words is represented by the longest symbol that depends on nothing outside it.
Only windows whose symbol occurs in several documents are compared, as whole windows.

A text that equals that of an earlier document repeats all of its windows, so it is not compared at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import on_columns, utf8
from ratelens.session import materialize

WINDOW = 13
#: More rounds give longer symbols, which fewer documents share by chance, but more of them.
ROUNDS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LEFT = np.uint64(1 << 40)


def _name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * _MIX + b) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * _MIX


def word_names(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit names of the words of all texts, each text followed by a 0, and where each text starts."""
    split = [t.split() for t in texts]
    starts = np.cumsum([0, *(len(words) + 1 for words in split)])
    names = np.zeros(starts[-1], np.uint64)
    is_word = np.ones(len(names), bool)
    is_word[starts[1:] - 1] = False
    words = np.array([word for words in split for word in words], object)
    if len(words):
        names[is_word] = pd.util.hash_array(words, categorize=False) | np.uint64(1)
    return names, starts


def window_names(names: np.ndarray) -> np.ndarray:
    """A 64-bit name for the window that starts at each word (of no use where it crosses a text's end)."""
    n = max(len(names) - WINDOW + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        out = out * _MIX + names[i:n + i]
    return _name(out, out)


def window_symbols(names: np.ndarray) -> np.ndarray:
    """For the window that starts at each word, the name of its longest inner symbol; 0 across a text's end."""
    names = np.append(np.uint64(0), names)
    n = len(names) - WINDOW + 1
    if n <= 1:
        return np.zeros(0, np.uint64)
    #: best[k, i]: the best symbol that depends on exactly the k words from i on.
    best = np.zeros((WINDOW + 1, len(names)), np.uint64)
    best[1] = np.where(names == 0, 0, (names >> np.uint64(4)) | np.uint64(1 << 60))

    def offer(symbol, length, low, high):
        near = np.flatnonzero(high - low <= WINDOW)
        key = (symbol[near] >> np.uint64(4)) | (np.minimum(length[near], 15).astype(np.uint64) << np.uint64(60))
        at = (high - low)[near], low[near]
        best[at] = np.maximum(best[at], key)

    # Runs of one word. A run depends on the words around it, which end it.
    new = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (names[1:] == 0)))
    length = np.diff(np.append(new, len(names)))
    symbol = np.where(length > 1, _name(names[new], length.astype(np.uint64)), names[new])
    text_end = names[new] == 0
    low, high = np.maximum(new - 1, 0), np.minimum(new + length + 1, len(names))
    runs = length > 1
    offer(symbol[runs], length[runs], low[runs], high[runs])
    for turn in range(ROUNDS):
        if len(symbol) < 2:
            break
        opens = (_name(symbol, np.full(len(symbol), turn, np.uint64)) & _LEFT) > 0
        merge = opens[:-1] & ~opens[1:] & ~text_end[:-1] & ~text_end[1:]
        # What stays alone depends on the neighbour that it did not merge with.
        beside = np.clip(np.arange(len(symbol)) + np.where(opens, 1, -1), 0, len(symbol) - 1)
        low_alone, high_alone = np.minimum(low, low[beside]), np.maximum(high, high[beside])
        first = np.append(merge, False)
        second = np.append(False, merge)
        joined = _name(symbol[first], symbol[second])
        both = length[first] + length[second]
        lows, highs = np.minimum(low[first], low[second]), np.maximum(high[first], high[second])
        offer(joined, both, lows, highs)
        symbol, length = symbol.copy(), length.copy()
        symbol[first], length[first], low_alone[first], high_alone[first] = joined, both, lows, highs
        keep = ~second
        symbol, length, low, high, text_end = symbol[keep], length[keep], low_alone[keep], high_alone[keep], text_end[keep]
    np.maximum.accumulate(best, axis=0, out=best)
    out = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        np.maximum(out, best[WINDOW - i, i:n + i], out=out)
    ends = np.cumsum(names == 0)
    crosses = ends[WINDOW - 1:] != np.append(0, ends[:n - 1])
    out[crosses] = 0
    return out[1:]


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """One list of distinct values for each of ``n`` owners."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)]
    ends = np.cumsum(np.append(0, np.bincount(owner[new], minlength=n)))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[new].view(np.int64)))


def _groups(texts: list[bytes], size: int = 1 << 20):
    """Ranges of texts of about ``size`` bytes."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size or i == len(texts) - 1:
            yield start, i + 1
            start, held = i + 1, 0


@on_columns("array<bigint>")
def symbols(text: pa.Array) -> pa.Array:
    """Names of the symbols that represent the windows of each text."""
    texts, out = utf8(text), []
    for a, b in _groups(texts):
        names, starts = word_names(texts[a:b])
        found = window_symbols(names)
        at = np.flatnonzero(found)
        out.append(_lists(found[at], np.searchsorted(starts, at, side="right") - 1, b - a))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def _listed(lists: pa.Array, a: int, b: int) -> np.ndarray:
    return np.unique(lists[a:b].flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


@on_columns("array<bigint>")
def windows(text: pa.Array, shared: pa.Array) -> pa.Array:
    """Names of the windows of each text whose symbol is among its ``shared`` ones."""
    texts, out = utf8(text), []
    for a, b in _groups(texts):
        names, starts = word_names(texts[a:b])
        at = np.flatnonzero(np.isin(window_symbols(names), _listed(shared, a, b)))
        out.append(_lists(window_names(names)[at], np.searchsorted(starts, at, side="right") - 1, b - a))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


@on_columns("struct<n_words:bigint,n_removed:bigint,text:string>")
def without(text: pa.Array, repeated: pa.Array, copy: pa.Array) -> pa.Array:
    """Each text without the words of its ``repeated`` windows, or of all windows in a ``copy``.

    The words left are joined by one blank.
    """
    out = []
    for t, gone, copied in zip(utf8(text), repeated, copy.to_pylist()):
        words = t.split()
        kept = words
        if copied:
            kept = words if len(words) < WINDOW else []
        elif gone.is_valid and len(gone) and len(words) >= WINDOW:
            names, _ = word_names([t])
            starts = np.flatnonzero(np.isin(window_names(names)[:len(words) - WINDOW + 1], gone.values.to_numpy().view(np.uint64)))
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + WINDOW, -1)
            kept = [word for word, covered in zip(words, np.cumsum(edge[:-1]).tolist()) if not covered]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode("utf-8", "replace")})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and remaining ``text`` for every row of ``docs``.

    A word goes when it lies in a window of 13 words that also starts in a document with a smaller id.
    Null texts have no words. Rows without an id are not compared and lose nothing. Rows that share an id
    count as one document. Windows are compared by 64-bit names.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    named = texts.where(F.col("id").isNotNull())
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    # One row for each different text, with the first document that has it.
    found = materialize(named.select("id", digest.alias("digest"), symbols("text").alias("symbols")).groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("symbols", "id").alias("symbols")), "symbols")
    each = found.select(F.col("first").alias("id"), F.explode("symbols").alias("symbol"))
    # Counting shuffles less than comparing ids would. Different texts under one id are sorted out below.
    several = materialize(each.groupBy("symbol").count().where("count > 1").select("symbol"), "shared-symbols")
    shared = each.join(several.hint("shuffle_hash"), "symbol").groupBy("id").agg(F.collect_list("symbol").alias("shared"))
    compared = materialize(named.join(shared, "id").select("id", windows("text", "shared").alias("windows")), "windows")
    each = compared.select("id", F.explode("windows").alias("window"))
    several = materialize(each.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
                          .select("window", "first"), "shared-windows")
    repeated = each.join(several.hint("shuffle_hash"), "window").where("id > first").groupBy("id").agg(F.collect_list("window").alias("repeated"))
    copied = found.where("first < last").select("digest", "first")
    copies = named.select("id", digest.alias("digest")).join(copied, "digest").where("id > first").groupBy("id").agg(F.collect_set("digest").alias("copies"))
    marks = repeated.join(copies, "id", "full")
    is_copy = F.coalesce(F.array_contains("copies", digest), F.lit(False))
    return texts.join(marks, "id", "left").select("id", without("text", "repeated", is_copy).alias("left")).select("id", "left.*")

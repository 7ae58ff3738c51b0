"""Groups of spelling variants: words of a corpus that differ by one letter, found by variable-length grams.

A word is framed by ``^`` and ``$`` and decomposed into one gram for each place: three letters, and a fourth
where the three are frequent. Frequent grams form a dictionary, pruned so that its size is bounded. What a gram
is depends on its own letters alone, so a changed letter affects just the grams that lie across it. Each
word therefore looks up two grams that no single change can both affect, the pair with the shortest lists:
whichever words are one change away hold at least one of the two, in the same place from the start or the end.
These lists are merged and every candidate is verified letter by letter.

Long lists are cut into blocks, and each pair of blocks is a group of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import on_columns
from ratelens.session import materialize

#: Characters beyond U+00FF and the signs before U+00C0.
_OTHER = re.compile(rb"(?:[\xc2\xc4-\xf4][\x80-\xbf]+)+")
_LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)) + bytes(range(128, 256))

GRAM = 3
#: The dictionary holds fewer grams than this: each makes up more than this share of all grams.
DICTIONARY_GRAMS = 100_000
BLOCK_WORDS = 20_000
PAIRS_AT_ONCE = 1_000_000
GRAMS = "array<struct<gram:string,at:int,role:int,blocks:int>>"


def only_letters(text: bytes) -> bytes:
    """UTF-8 text of the same length: A-Z in lower case, a blank for each byte that belongs to no letter up to U+00FF."""
    return _OTHER.sub(lambda m: b" " * len(m[0]), text).translate(_LETTERS)


def _tallied(counts: Counter, name: str) -> pa.RecordBatch:
    out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], [name, "n"])
    counts.clear()
    return out


def _count_words(least_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tally(words: list[bytes]) -> pa.RecordBatch:
            counts = pa.array(words, pa.binary()).value_counts()
            word = counts.field("values").cast(pa.string())
            found = pa.RecordBatch.from_arrays([word, counts.field("counts")], ["word", "n"])
            return found.filter(pc.greater_equal(pc.utf8_length(word), least_length))

        words: list[bytes] = []
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    words += only_letters(text.as_buffer().to_pybytes()).split()
                if len(words) > 2_000_000:
                    yield tally(words)
                    words = []
        yield tally(words)

    return count


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_times: int = 3) -> DataFrame:
    """Runs of letters up to U+00FF with A-Z in lower case, and how often each occurs (``word``, ``n``)."""
    tallied = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_count_words(least_length), "word string, n bigint")
    return tallied.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for word in batch.column(0).to_pylist():
            framed = f"^{word}$"
            for size in (GRAM, GRAM + 1):
                counts.update([framed[at:at + size] for at in range(len(framed) - size + 1)])
            if len(counts) > 500_000:
                yield _tallied(counts, "gram")
    yield _tallied(counts, "gram")


def gram_dictionary(words: DataFrame, size: int) -> dict[str, int]:
    """The frequent grams among ``words`` and their counts; fewer than ``size``, however many words there are."""
    counts = materialize(words.select("word").mapInArrow(_count_grams, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return {row.gram: row.n for row in counts.where(F.col("n") > total / size).toLocalIterator()}


def decompose(word: str, dictionary: dict[str, int]) -> list[tuple[int, str]]:
    """Place and gram for every place of the framed word."""
    framed = f"^{word}$"
    places = range(len(framed) - GRAM + 1)
    return [(at, framed[at:at + GRAM + (framed[at:at + GRAM] in dictionary)]) for at in places]


def probes(grams: list[tuple[int, str]], dictionary: dict[str, int]) -> tuple[int, int]:
    """Two grams that no single change affects both of, with the shortest lists: their places."""
    cost = [dictionary.get(gram, 0) for _, gram in grams]
    best, last = [len(grams) - 1] * len(grams), len(grams) - 1
    for at in range(len(grams) - 1, -1, -1):
        last = best[at] = at if cost[at] < cost[last] else last
    pairs = [(cost[at] + cost[best[at + len(gram)]], at, best[at + len(gram)]) for at, gram in grams if at + len(gram) < len(grams)]
    return min(pairs)[1:]


def _with_grams(dictionary: dict[str, int], block_words: int):
    @on_columns(GRAMS)
    def grams_of(word: pa.Array) -> pa.Array:
        out = []
        for text in word.to_pylist():
            grams = decompose(text, dictionary)
            left, right = probes(grams, dictionary)
            out.append([{"gram": gram, "at": at, "role": (at == left) + 2 * (at == right), "blocks": 1 + dictionary.get(gram, 0) // block_words}
                        for at, gram in grams])
        return pa.array(out, pa.list_(pa.struct([("gram", pa.string()), ("at", pa.int32()), ("role", pa.int32()), ("blocks", pa.int32())])))

    return grams_of


def one_change(letters: np.ndarray, a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which words at ``a`` become those at ``b`` by one replaced letter, or one inserted where ``b`` is ``longer``.

    Every word in ``letters`` ends with a 0. Of two words of one length, only the smaller counts as ``a``.
    """
    left = np.flatnonzero(a != b)
    a, b, longer = a[left], b[left], longer[left]
    x, y = a.copy(), b.copy()
    walking = np.arange(len(left))
    while len(walking):
        walking = walking[letters[x[walking]] == letters[y[walking]]]
        x[walking] += 1
        y[walking] += 1
    walking = np.flatnonzero(longer | (letters[x] < letters[y]))
    x[walking] += ~longer[walking]
    y[walking] += 1
    found = []
    while len(walking):
        walking = walking[letters[x[walking]] == letters[y[walking]]]
        ended = letters[x[walking]] == 0
        found.append(walking[ended])
        walking = walking[~ended]
        x[walking] += 1
        y[walking] += 1
    return left[np.concatenate(found)] if found else left[:0]


def _candidates(group: np.ndarray, place: np.ndarray, size: np.ndarray, asking: np.ndarray) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an ``asking`` word and one of its group with its gram in the same place, as long or one letter longer."""
    key = (group << 48) | (place << 24) | size
    order = np.argsort(key, kind="stable")
    low = np.searchsorted(key[order], key[asking])
    times = np.searchsorted(key[order], key[asking] + 1, side="right") - low
    ends = np.cumsum(times)
    start = 0
    while start < len(asking):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - times[start] + PAIRS_AT_ONCE, side="right")))
        n = times[start:stop]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(asking[start:stop], n), order[np.repeat(low[start:stop], n) + within]
        start = stop


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verified pairs within groups of words that share a gram; each group is one row."""
    for batch in batches:
        same_block, members = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        rows = members.flatten()
        field = lambda name: pc.struct_field(rows, name)
        word, n = field("word"), field("n")
        at, role, block = (field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("at", "role", "block"))
        letters = np.frombuffer("\0".join([*word.to_pylist(), ""]).encode("latin-1"), np.uint8)
        size = pc.utf8_length(word).to_numpy(zero_copy_only=False).astype(np.int64)
        start = np.cumsum(size + 1) - size - 1
        group = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
        for bit, place in ((1, at), (2, size + 2 - at)):
            for a, b in _candidates(group, place, size, np.flatnonzero(role & bit)):
                meets = same_block[group[a]] | (block[a] != block[b])
                a, b = a[meets], b[meets]
                found = one_change(letters, start[a], start[b], size[b] > size[a])
                a, b = pa.array(a[found]), pa.array(b[found])
                yield pa.RecordBatch.from_arrays([word.take(a), n.take(a), word.take(b), n.take(b)], ["a", "n_a", "b", "n_b"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (``word`` of at least five letters up to U+00FF, and ``n``) that one change separates, once.

    A change inserts, deletes or replaces one letter. Columns: ``a``, ``n_a``, ``b``, ``n_b``.
    """
    grams = words.select("word", "n", F.explode(_with_grams(gram_dictionary(words, DICTIONARY_GRAMS), BLOCK_WORDS)("word")).alias("g"))
    block = F.pmod(F.xxhash64("word"), "g.blocks").cast("int")
    placed = grams.select("word", "n", "g", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("g.blocks") - 1)).alias("other"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    groups = placed.groupBy("g.gram", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.struct("word", "n", "g.at", "g.role", "block")).alias("members"))
    pairs = groups.select((F.col("low") == F.col("high")).alias("same"), "members").mapInArrow(
        _near_pairs, "a string, n_a bigint, b string, n_b bigint")
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from each word ends. Every round doubles the distance looked ahead."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_times: int = 3) -> DataFrame:
    """Each frequent word of ``docs`` with the word that it is probably a variant of.

    ``form`` is the most frequent word one letter away (ties: the smallest), if at least twice as frequent; ``root``
    is where following forms ends, the word itself if it has none. ``n_near`` counts all words one letter away.
    Null and empty texts have no words; repeated rows count each time; other columns of ``docs`` don't matter.
    """
    words = materialize(count_words(docs, text_col, least_times=least_times), "words")
    pairs = materialize(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    near = both.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("rank"), "b")).alias("best"))
    better = -F.col("best.rank") >= 2 * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", F.when(better, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(better, -F.col("best.rank")).alias("form_n"))
    known = materialize(known, "word-forms")
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

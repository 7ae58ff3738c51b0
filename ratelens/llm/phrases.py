"""Benchmark phrases in a corpus, found through a distributed positional inverted index.

The index has one row for each part of the corpus, a few megabytes of text: its documents, its distinct terms and,
term after term, the places where each stands. To find a phrase in a part, the places of its rarest term are taken
as candidates, and the lists of the other terms, rarest first and shifted by their offsets in the phrase, are
intersected with them. Phrases are searched in blocks; each block meets each part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import on_columns, utf8
from ratelens.session import materialize, setting

PHRASE_WORDS = 10
PART_BYTES = 4 << 20
PHRASES_PER_BLOCK = 20_000
#: Rows of the index are megabytes long. By default Parquet counts bytes only every 100 rows, so that a whole task's
#: index would be held at once, by its writer and again by every reader.
SMALL_GROUPS = {"parquet.block.size": str(8 << 20), "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1"}
#: Letters and digits, A-Z in lower case, and all bytes of characters beyond ASCII; a blank for anything else.
_WORDS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

INDEX = "part bigint, ids array<bigint>, sizes array<int>, terms array<string>, times array<int>, places binary"
FOUND = "part bigint, number int, spans array<struct<first:bigint,last:bigint>>, items array<string>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _index_part(part: int, ids: list[int], split: list[list[bytes]]) -> pa.RecordBatch:
    """Documents follow one another with one free place after each."""
    sizes = np.array([len(s) for s in split], np.int64)
    coded = pa.array([word for s in split for word in s], pa.binary()).dictionary_encode()
    term = coded.indices.to_numpy().astype(np.int32)
    place = (np.arange(len(term)) + np.repeat(np.arange(len(split)), sizes)).astype("<i4")
    places = place[np.argsort(term, kind="stable")]
    times = np.bincount(term, minlength=len(coded.dictionary)).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([part]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())),
        pa.ListArray.from_arrays(pa.array([0, len(times)], pa.int32()), coded.dictionary.cast(pa.string())),
        pa.array([times], pa.list_(pa.int32())), pa.array([places.tobytes()], pa.binary()),
    ], ["part", "ids", "sizes", "terms", "times", "places"])


def _build(part_bytes: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, split, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                ids.append(doc_id)
                split.append(words(data))
                held += len(data)
                if held >= part_bytes:
                    yield _index_part(part, ids, split)
                    part, ids, split, held = part + 1, [], [], 0
        if ids:
            yield _index_part(part, ids, split)

    return build


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Index of all rows of ``docs``, written once. A null text has no words; ids may be null or repeat."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return materialize(rows.mapInArrow(_build(part_bytes), INDEX), "phrase-index", **SMALL_GROUPS)


@on_columns("array<string>")
def phrases_of(text: pa.Array) -> pa.Array:
    """All runs of ``PHRASE_WORDS`` words of each text; a shorter text is one phrase."""
    out = []
    for t in utf8(text):
        found = words(t)
        size = min(len(found), PHRASE_WORDS)
        out.append({b" ".join(found[at:at + size]) for at in range(len(found) - size + 1)} if size else ())
    return pa.array([[p.decode() for p in phrases] for phrases in out], pa.list_(pa.string()))


def phrase_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The different phrases of ``items`` with the items that hold them, some thousands in a row."""
    rows = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), F.explode(phrases_of(text_col)).alias("phrase"))
    phrases = materialize(rows.groupBy("phrase").agg(F.collect_set("item").alias("items")), "phrases")
    blocks = 1 + phrases.count() // PHRASES_PER_BLOCK
    members = phrases.groupBy(F.pmod(F.xxhash64("phrase"), F.lit(blocks))).agg(F.collect_list(F.struct("phrase", "items")).alias("m"))
    return materialize(members.select(F.col("m.phrase").alias("phrases"), F.col("m.items").alias("owners")), "phrase-blocks")


def find_in_part(sizes: np.ndarray, terms: pa.Array, times: np.ndarray, places: np.ndarray, phrases: pa.Array,
                 slack: int = 0) -> tuple[np.ndarray, ...]:
    """Phrase, document, first and last place of every match in one part of the index.

    Each word of a match stands within ``slack`` words of its due place, counted from the phrase's rarest word.
    """
    split = pc.split_pattern(phrases, " ")
    length = np.diff(split.offsets.to_numpy())
    inside = np.arange(length.max(initial=1)) < length[:, None]
    term = np.zeros(inside.shape, np.int64)
    term[inside] = pc.fill_null(pc.index_in(split.flatten(), value_set=terms), -1).to_numpy()
    times = times.astype(np.int64)
    cost = np.where(inside, np.append(times, 0)[term], np.iinfo(np.int64).max)
    rarest_first = np.argsort(cost, axis=1, kind="stable")
    ends = np.cumsum(times)
    listed = (np.repeat(np.arange(len(times)), times) << 32) | places
    doc_start = np.cumsum(sizes + 1) - sizes - 1

    rare = rarest_first[:, 0]
    first_term = term[np.arange(len(term)), rare]
    n = np.where((term >= 0).all(axis=1), np.append(times, 0)[first_term], 0)
    phrase = np.repeat(np.arange(len(n)), n)
    at = places[np.repeat(ends[first_term] - n, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)].astype(np.int64)
    doc = np.searchsorted(doc_start, at, side="right") - 1
    start, low, high = at - rare[phrase], at, at
    for k in range(1, inside.shape[1]):
        more = length[phrase] > k
        offset = rarest_first[phrase, k]
        wanted = term[phrase, offset]
        due = start + offset
        begin = np.maximum(due - slack, doc_start[doc])
        found = np.minimum(np.searchsorted(listed, (wanted << 32) | begin), len(listed) - 1)
        place = np.where(more, listed[found] & 0xFFFFFFFF, at)
        fits = ~more | ((listed[found] >> 32 == wanted) & (place <= np.minimum(due + slack, doc_start[doc] + sizes[doc] - 1)))
        phrase, doc, at, start = phrase[fits], doc[fits], at[fits], start[fits]
        low, high = np.minimum(low[fits], place[fits]), np.maximum(high[fits], place[fits])
    return phrase, doc, low - doc_start[doc], high - doc_start[doc]


def _merged(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, list[dict]]:
    """Covered stretches of each document."""
    out: dict[int, list[dict]] = {}
    for i in np.lexsort((low, doc)):
        spans = out.setdefault(int(doc[i]), [])
        if spans and low[i] <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], int(high[i]))
        else:
            spans.append({"first": int(low[i]), "last": int(high[i])})
    return out


def _search(slack: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sizes, terms, times, places, phrases, owners in zip(*batch.columns):
                phrase, doc, low, high = find_in_part(
                    sizes.values.to_numpy().astype(np.int64), terms.values, times.values.to_numpy(),
                    np.frombuffer(places.as_buffer(), "<i4"), phrases.values, slack)
                pairs = np.unique(np.stack([doc, phrase], axis=1), axis=0)
                items: dict[int, set[str]] = {}
                for d, holders in zip(pairs[:, 0].tolist(), owners.values.take(pa.array(pairs[:, 1])).to_pylist()):
                    items.setdefault(d, set()).update(holders)
                spans = _merged(doc, low, high)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.as_py()] * len(spans), pa.int64()), pa.array(list(spans), pa.int32()),
                    pa.array(list(spans.values()), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array([list(items[d]) for d in spans], pa.list_(pa.string())),
                ], ["part", "number", "spans", "items"])

    return search


def find_items(index: DataFrame, items: DataFrame, slack: int = 0, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Per indexed document: ``id``, ``n_words``, the ``spans`` of words that lie in phrases of ``items``, and whose they are.

    With ``slack`` 0 phrases match word for word; otherwise each word may stand up to so many words from its due
    place, in any order. Spans of one block of phrases don't overlap; ``last`` is inside. Items without an id or
    without words are found nowhere; repeated ones count once.
    """
    parts = index.select("part", "sizes", "terms", "times", "places")
    matches = parts.crossJoin(phrase_blocks(items, id_col, text_col)).mapInArrow(_search(slack), FOUND)
    with setting(index.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        matches = materialize(matches, "phrase-matches")
    found = matches.groupBy("part", "number").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    docs = index.select("part", F.posexplode(F.arrays_zip("ids", "sizes")).alias("number", "doc"))
    empty = lambda name: F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name)
    return docs.join(found, ["part", "number"], "left").select(
        F.col("doc.ids").alias("id"), F.col("doc.sizes").cast("bigint").alias("n_words"), empty("spans"), empty("items"))


def n_covered(spans: Column) -> Column:
    """Number of words in sorted ``spans``, those of several spans once."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).cast("bigint").alias("last"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, a["last"]), F.lit(0))).alias("n"),
        F.greatest(a["last"], s["last"]).alias("last")), lambda a: a["n"])


def contamination_report(found: DataFrame) -> DataFrame:
    """How many words of each document stand in benchmark items, and a digest of these items' ids."""
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_covered(F.col("spans")).alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))

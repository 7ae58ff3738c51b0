"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

Signatures need two permutations of the 32-bit numbers: one scatters the shingles, the other, shifted
circularly by k, gives coordinate k. Bands of coordinates put documents into buckets. Equal word
sequences are one document from the start. In a bucket, each document first meets the smallest one only.
Buckets that still hold several components afterwards are cut into blocks of bounded size. Within a block,
then between blocks, signatures that come close are confirmed on full sets at once, and only links that join
two components are handed on: a group of near copies gives about as many links as it has documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.components import connected_components
from ratelens.llm.texts import on_columns, utf8
from ratelens.operators.relational import join_dimension
from ratelens.session import materialize

SHINGLE_WORDS = 5
#: A pair with Jaccard similarity 0.75 shares no band with a probability of 8 in a million.
BANDS, ROWS = 60, 6
PERCENT = 75
#: Equal coordinates from which a pair is worth confirming. At similarity 0.75 fewer are as rare as no shared band.
CLOSE = int(0.65 * BANDS * ROWS)
#: Shingles in a block, about a megabyte.
BLOCK_SHINGLES = 250_000
#: Bands whose buckets are searched within their blocks first, which joins most of each group.
FIRST_BANDS = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit names of the distinct 5-word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    names = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(len(words), SHINGLE_WORDS)
    total = np.full(len(names) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _MIX + names[i:len(names) - size + 1 + i]
    return np.unique(total)


def _scatter(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the unsigned 32-bit numbers."""
    x = x * np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` minima for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    placed = _scatter((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    out = np.empty((size, len(sets)), np.uint32)
    for k in range(size):
        out[k] = np.minimum.reduceat(_scatter(placed - np.uint32(k), 0x7FEB352D, 0x846CA68B), starts)
    return out.T


def band_names(signature: np.ndarray) -> np.ndarray:
    """64-bit names of the bands of each signature."""
    rows = signature.reshape(len(signature), -1, ROWS).astype(np.uint64)
    names = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(ROWS):
        names = (names + rows[:, :, i]) * _MIX
        names ^= names >> np.uint64(29)
    return names.view(np.int64)


def _signed(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Signatures of the sets that are not empty, some at a time."""
    group, held = [], 0
    full = [s for s in sets if len(s)]
    for i, s in enumerate(full):
        group.append(s)
        held += len(s)
        if held > 30_000 or i == len(full) - 1:
            yield signatures(group)
            group, held = [], 0


@on_columns("struct<n:bigint,sequence:binary,bands:array<bigint>>")
def minhash(text: pa.Array) -> pa.Array:
    """Number of shingles, digest of the word sequence, and band names."""
    texts = utf8(text)
    sets = [shingles(t) for t in texts]
    bands = [np.empty(0, np.int64), *(band_names(signed).ravel() for signed in _signed(sets))]
    has = np.array([len(s) > 0 for s in sets], bool)
    ends = np.cumsum(np.append(0, has * BANDS)).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array([hashlib.blake2b(b" ".join(t.lower().split()), digest_size=16).digest() for t in texts], pa.binary()),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
    ], ["n", "sequence", "bands"])


@on_columns("struct<signature:binary,shingles:binary>")
def full_sets(text: pa.Array) -> pa.Array:
    """The low byte of each coordinate, and all shingles by 32-bit names, of texts that have words."""
    sets = [shingles(t) for t in utf8(text)]
    low = [row.tobytes() for signed in _signed(sets) for row in signed.astype(np.uint8)]
    return pa.StructArray.from_arrays([pa.array(low, pa.binary()), pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets], pa.binary())], ["signature", "shingles"])


def _reach(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles are similar."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


@on_columns("boolean")
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts reach the similarity."""
    out, last, kept = [], None, None
    for a, b in zip(utf8(left), utf8(right)):
        if a != last:
            last, kept = a, shingles(a)
        out.append(_reach(kept, shingles(b)))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(first, "a").join(second, "b")
    return materialize(joined.select("a", "b", similar("text_a", "text_b").alias("same")), "near-links").where("same").select("a", "b")


def _members(members: pa.ListScalar) -> tuple:
    """Ids, components, signatures and shingle sets of one block."""
    rows = members.values
    ids, component = (pc.struct_field(rows, name).to_numpy(zero_copy_only=False) for name in ("id", "component"))
    signature = np.frombuffer(b"".join(pc.struct_field(rows, "signature").to_pylist()), np.uint8).reshape(len(rows), -1)
    return ids, component.copy(), signature, [np.frombuffer(s, np.uint32) for s in pc.struct_field(rows, "shingles").to_pylist()]


def joining_links(left: tuple, right: tuple) -> Iterator[tuple[int, int]]:
    """Confirmed links between members of two blocks, or of one given twice, that join components.

    Every pair is looked at unless links found before have put both into one component.
    """
    ids, component, signature, sets = right
    n = np.array([len(s) for s in sets])
    for i, (own_id, signed, own) in enumerate(zip(left[0], left[2], left[3])):
        at = np.flatnonzero((component != left[1][i]) & (100 * np.minimum(n, len(own)) >= PERCENT * np.maximum(n, len(own))))
        close = np.count_nonzero(signature[at] == signed, axis=1)
        for j in at[np.argsort(-close, kind="stable")][:np.count_nonzero(close >= CLOSE)]:
            if component[j] != left[1][i] and _reach(own, sets[j]):
                yield int(own_id), int(ids[j])
                merged = component[j]
                for labels in (left[1], component):
                    labels[labels == merged] = left[1][i]


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, same in zip(*(batch.column(i) for i in range(3))):
            block = _members(left)
            found = list(joining_links(block, block if same.as_py() else _members(right)))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in range(2)], ["a", "b"])


def _may_match(n: str, m: str):
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def _links_left(buckets: DataFrame, links: DataFrame, texts: DataFrame, within_blocks: bool = False) -> DataFrame:
    """Links that join components of ``links``, found in the buckets that hold several; ``a``, ``b``."""
    joined = materialize(connected_components(links), "near-components")
    named = materialize(buckets.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", "n", F.coalesce("component", "id").alias("component")), "named-buckets")
    mixed = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("n"))
    mixed = materialize(mixed.where("low != high").select("band", F.ceil(F.col("n") / BLOCK_SHINGLES).alias("blocks")), "mixed-bands")
    rows = materialize(named.join(mixed, "band").select("band", "blocks", "id", "component"), "mixed-buckets")
    some = materialize(rows.select("id").distinct(), "near-ids")
    wanted = join_dimension(texts, some, "id").where(F.length("text") > 0)
    sets = materialize(wanted.select("id", full_sets("text").alias("s")).where(F.length("s.shingles") > 0), "near-sets")
    blocks = rows.join(sets, "id").groupBy("band", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "component", "s.signature", "s.shingles")).alias("members"))
    if within_blocks:
        none = F.array().cast(blocks.schema["members"].dataType)
        met = blocks.select("members", none.alias("other"), F.lit(True).alias("same"))
    else:
        blocks = materialize(blocks, "bucket-blocks")
        other = blocks.select("band", F.col("block").alias("block_b"), F.col("members").alias("other"))
        met = blocks.join(other, "band").where("block <= block_b").select("members", "other", (F.col("block") == F.col("block_b")).alias("same"))
    return materialize(met.mapInArrow(_join_blocks, "a bigint, b bigint").distinct(), "near-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component`` and ``kept`` for every row of ``docs``.

    The component of a document is the smallest id that it is linked with directly or through others.
    Texts without words, null ones included, are linked with nothing. Rows that share an id are one
    document. Rows without an id have no component and are kept.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(texts.select("id", minhash("text").alias("m")).select("id", "m.*"), "minhash")
    usable = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    copies = materialize(usable.groupBy("sequence").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times"))
                         .where("times > 1").select("sequence", "first"), "copies")
    copied = materialize(usable.select("id", "sequence").join(copies, "sequence").where("id != first").distinct(), "copy-links")
    # An id may have other texts besides its copy; these are still searched.
    single = usable.join(copied, ["id", "sequence"], "left_anti")
    placed = single.select("id", "n", F.posexplode("bands").alias("turn", "band"))
    shared = materialize(placed.groupBy("band").agg(F.min(F.struct("id", "n")).alias("head"), F.count(F.lit(1)).alias("times"))
                         .where("times > 1").select("band", "head"), "shared-bands")
    buckets = materialize(placed.join(shared, "band").select("turn", "band", "id", "n", "head"), "buckets")

    to_head = buckets.where((F.col("id") != F.col("head.id")) & _may_match("n", "head.n"))
    stars = to_head.groupBy("id").agg(F.min("head.id").alias("a")).select("a", F.col("id").alias("b"))
    links = _confirmed(stars, texts)
    links = links.union(_links_left(buckets.where(F.col("turn") < FIRST_BANDS), links, texts, within_blocks=True))
    links = links.union(_links_left(buckets, links, texts)).union(copied.select("id", "first"))

    components = materialize(connected_components(links), "near-components")
    found = signed.select("id", "n").join(components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select("id", F.col("n").alias("n_shingles"), component.alias("component"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the row with the smallest id.

    Different texts under one id are compared like those of different ids. Of rows that share id and
    text, one stays. Rows without an id all stay.
    """
    known = docs.where(F.col(id_col).isNotNull()).select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).cast("bigint").alias("id"),
        F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    linked = near_duplicates(known, "key", "text").where("component != id").select(F.col("id").alias("key"), "component")
    linked = materialize(linked.distinct(), "near-linked")
    lowest = linked.select(F.col("component").alias("key"), "component").distinct()
    members = materialize(linked.union(lowest).join(known.select("id", "key"), "key"), "near-members")
    first = members.groupBy("component").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    dropped = materialize(members.join(first, "key", "left_anti").select("id", "key").distinct(), "near-duplicates")
    kept = known.select("doc", "id", "key").join(dropped, ["id", "key"], "left_anti").dropDuplicates(["id", "key"])
    return kept.select("doc.*").union(docs.where(F.col(id_col).isNull()))

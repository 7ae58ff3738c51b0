"""Token ids in flat binary files, each id in as few bits as the vocabulary needs.

A file holds consecutive documents (all numbers little-endian)::

    "TOKBITS1"  bits  ids per block  documents  ids             8 bytes, then 4 unsigned 64-bit numbers
    document ids, index of each document's first id             signed / unsigned 64-bit, one per document
    byte offset of each block, and the end of the last          unsigned 64-bit, blocks + 1
    blocks                                                      packed ids, lowest bit first

Any id can be read alone: its block's offset is in the header and all blocks but the last have the
same number of ids. Documents are in ascending order within a file and from file to file. Files are
written under their final name only when complete, so a repeated task leaves the same files behind.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelens.llm.texts import ChunkEncoder, tokenizer_file
from ratelens.session import materialize

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16
#: A file is closed once it holds so many ids, so that a reader needs little memory.
FILE_IDS = 1 << 22


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits for each id, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(spread, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids in ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    out = np.zeros((n, 32), np.uint8)
    out[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(out, axis=1, bitorder="little").view("<u4").ravel()


def file_bytes(doc_ids: list[int], ids: list[np.ndarray], bits: int, block: int = BLOCK_IDS) -> bytes:
    sizes = np.array([len(i) for i in ids], np.int64)
    stream = np.concatenate(ids)
    blocks = [pack(stream[at:at + block], bits) for at in range(0, len(stream), block)]
    offsets = np.cumsum([0, *map(len, blocks)])
    head = np.array([bits, block, len(doc_ids), len(stream)], "<u8")
    starts = np.cumsum(sizes) - sizes
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), starts.astype("<u8").tobytes(),
                     offsets.astype("<u8").tobytes(), *blocks])


class TokenFile:
    """Reads documents or any range of ids from the bytes of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.data = data
        self.bits, self.block, docs, self.n_ids = (int(x) for x in np.frombuffer(data, "<u8", 4, 8))
        self.doc_ids = np.frombuffer(data, "<i8", docs, 40)
        self.starts = np.append(np.frombuffer(data, "<u8", docs, 40 + 8 * docs).astype(np.int64), self.n_ids)
        blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(data, "<u8", blocks + 1, 40 + 16 * docs).astype(np.int64)
        self.body = 40 + 16 * docs + 8 * (blocks + 1)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file, touching only the blocks that hold them."""
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block
        read = [unpack(self.data[self.body + self.offsets[b]:self.body + self.offsets[b + 1]], self.bits,
                       min(self.block, self.n_ids - b * self.block)) for b in range(first, last + 1)]
        return np.concatenate(read)[start - first * self.block:end - first * self.block]

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.starts[i], self.starts[i + 1])

    def documents(self, first: int, end: int) -> list[np.ndarray]:
        """Ids of the documents from ``first`` to before ``end``; each block is unpacked once."""
        starts = self.starts[first:end + 1]
        return np.split(self.ids(starts[0], starts[-1]), starts[1:-1] - starts[0])


class Vocabulary(NamedTuple):
    encoder: ChunkEncoder
    bits: int


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """Encoder of a byte-level tokenizer file, and the bits that its largest id needs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = tokenizer.get_vocab()
    n_bytes = np.zeros(max(ids.values()) + 1, np.int64)
    for token, i in ids.items():
        n_bytes[i] = len(token)

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        """Words with a leading blank are encoded many at a time: a blank always begins a new token."""
        out: dict[str, bytes] = {}
        words = [c for c in chunks if c[0] == " " and not c.isspace()]
        groups = [words[at:at + 500] for at in range(0, len(words), 500)]
        for group, coded in zip(groups, tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            found = np.array(coded.ids, "<u4")
            ends = np.cumsum(list(map(len, map(str.encode, group))))
            cuts = (4 * np.searchsorted(np.cumsum(n_bytes[found]), ends) + 4).tolist()
            data = found.tobytes()
            out.update((c, data[a:b]) for c, a, b in zip(group, [0, *cuts], cuts))
        rest = [c for c in chunks if c not in out]
        for chunk, coded in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            out[chunk] = np.array(coded.ids, "<u4").tobytes()
        return [out[c] for c in chunks]

    return Vocabulary(ChunkEncoder(encode_chunks), int(max(ids.values())).bit_length())


def _writer(path: str, folder: str, end_id: int, file_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        end = np.array([end_id], "<u4").tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        part, written, doc_ids, ids, n = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{part:08d}-{written:06d}.tokens"
            unfinished = f"{root}/_{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out:
                out.write(file_bytes(doc_ids, ids, words.bits))
            store.move(unfinished, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(doc_ids)], "n_ids": [n]})

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, coded in zip(batch.column(0).to_pylist(), words.encoder.encode(texts)):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(coded + end, "<u4"))
                n += len(ids[-1])
                if n >= file_ids:
                    yield close()
                    written, doc_ids, ids, n = written + 1, [], [], 0
        if doc_ids:
            yield close()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``docs`` into token files in ``folder``, in ascending order of id, and return the list of files.

    ``folder`` is a URI that every executor can write to. Each document ends with ``end_id``. A null
    text is encoded as an empty one; rows without an id are left out, as no reader could name them;
    rows that share an id follow one another, ordered by text.
    """
    path = tokenizer or tokenizer_file(VOCABULARY)
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(parts, "id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    ordered = ordered.sortWithinPartitions("id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")), "text")
    return materialize(ordered.mapInArrow(
        _writer(path, folder, end_id, file_ids), "file string, n_docs bigint, n_ids bigint"), "token-file-list")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids before it in all files) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` takes them.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                file = TokenFile(content.as_py())
                for at in range(0, len(file.doc_ids), 1000):
                    some = range(at, min(at + 1000, len(file.doc_ids)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name.as_py()] * len(some)), pa.array(file.doc_ids[at:at + 1000]),
                        pa.array(file.starts[some.start:some.stop]), pa.array([ids.tobytes() for ids in file.documents(some.start, some.stop)], pa.binary()),
                    ], ["file", "doc_id", "within", "ids"])

    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    found = content.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    docs = found.mapInArrow(read, "file string, doc_id bigint, within bigint, ids binary")
    return docs.join(before, "file").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "ids")

"""Byte-level BPE through sentencepiece, with a model written straight from a rank file.

Each byte is mapped to a character of its own (U+0100 + byte), so that every token of the
vocabulary is an ordinary piece. Its score is its negative rank: sentencepiece merges the best
score first, which is the order of the ranks. Normalisation is the identity. Texts are cut by the
split pattern first; decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import SPACE, ChunkEncoder, on_columns, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    .replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
#: Stands between pre-tokens; no piece holds it, so nothing merges across it.
BETWEEN = "\n"


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length and bytes."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out + bytes([n]))

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def mapped(parts: list[bytes]) -> str:
    """One character for each byte, and ``BETWEEN`` between the parts."""
    chars = np.frombuffer(b" ".join(parts), np.uint8).astype("<u2") + 0x100
    chars[np.cumsum([len(part) + 1 for part in parts[:-1]], dtype=np.int64) - 1] = ord(BETWEEN)
    return chars.tobytes().decode("utf-16-le")


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the id after the last is unknown."""
    pieces = [_field(1, mapped([token]).encode()) + _field(2, -float(rank)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes and decodes with the vocabulary in one rank file."""

    def __init__(self, path: str):
        self.tokens = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.ids = {token: rank for rank, token in enumerate(self.tokens)}
        self.encoder = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Pre-tokens that are tokens themselves need no merging; all others go through the model together."""
        split = [[part.encode("utf-8", "replace") for part in PATTERN.findall(chunk)] for chunk in chunks]
        new = list({part for parts in split for part in parts if part not in self.ids})
        merged = {}
        for at in range(0, len(new), 1000):
            some = new[at:at + 1000]
            ids = np.array(self.model.encode(mapped(some)), "<u4")
            cuts = np.flatnonzero(ids == len(self.tokens))
            starts, ends = [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]
            data = ids.tobytes()
            merged.update((part, data[4 * a:4 * b]) for part, a, b in zip(some, starts, ends, strict=True))
        one = lambda part: merged[part] if part in merged else self.ids[part].to_bytes(4, "little")
        return [b"".join(map(one, parts)) for parts in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def _encoded(text: pa.Array, coder: Codec) -> pa.ListArray:
    ids, ends = bytearray(), [0]
    for coded in coder.encoder.encode([t or "" for t in text.to_pylist()]):
        ids += coded
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))


def _decoded(ids: pa.ListArray, coder: Codec) -> pa.Array:
    return pa.array([coder.decode(i.values.to_pylist()) if i.is_valid else None for i in ids], pa.binary())


def encode_texts(text: Column, folder: str | None = None, vocabulary: str = VOCABULARY) -> Column:
    """Ids of each text as ``array<int>``; a null text has none, as an empty one."""
    @on_columns("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        return _encoded(text, codec(tokenizer_file(vocabulary, folder)))

    return encode(text)


def decode_ids(ids: Column, folder: str | None = None, vocabulary: str = VOCABULARY) -> Column:
    """Bytes of each list of ids; null for null."""
    @on_columns("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(ids, codec(tokenizer_file(vocabulary, folder)))

    return decode(ids)


def round_trip(text: Column, folder: str | None = None, vocabulary: str = VOCABULARY) -> Column:
    """The ``ids`` of each text and the ``bytes`` that they decode to, from one pass over the texts."""
    @on_columns("struct<ids:array<int>,bytes:binary>")
    def both(text: pa.Array) -> pa.Array:
        coder = codec(tokenizer_file(vocabulary, folder))
        ids = _encoded(text, coder)
        return pa.StructArray.from_arrays([ids, _decoded(ids, coder)], ["ids", "bytes"])

    return both(text)


def encode_documents(docs: DataFrame, folder: str | None = None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` wrapped as ``doc``, with their ``ids``. A null text is encoded as an empty one."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), encode_texts(F.col(text_col), folder).alias("ids"))


def round_trip_report(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number and digest of the ids of each document, and digest of the bytes they decode to."""
    coded = docs.select(F.col(id_col), round_trip(F.col(text_col), folder).alias("coded"))
    return coded.select(
        id_col, F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"), F.sha2("coded.bytes", 256).alias("decoded_sha256"))

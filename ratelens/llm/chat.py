r"""Chat formatting: turns become training text with a loss mask.

A turn is written as ``<|start|>role<|say|>text<|end|>``. Control strings inside roles and texts,
those of this template and of other common ones, get a backslash after their first character, and one
more if they have some already; reading takes one away, so every text comes back as it was.

Batches are assembled by columns: the lengths of all segments give their places in one preallocated
buffer, and headers, roles and texts are copied there by index, without a loop over rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SAY, END = "<|start|>", "<|say|>", "<|end|>"
#: What may follow ``<`` or ``[`` in a control string.
CONTROL = r"(\||/?s>|/?INST\])"
TRAINED_ROLE = "assistant"
#: A conversation is handed over in parts of about this size, so that none has to fit in memory.
PART_BYTES = 1 << 24

FORMATTED = "conv_id bigint, part int, n_turns int, text string, loss array<struct<start:int,end:int>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + CONTROL, r"\1\2\\\3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])(\\*)\\" + CONTROL, r"\1\2\3", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the length of each."""
    if not len(texts):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return held[ends[0]:ends[-1]], np.diff(ends)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Write the columns' texts side by side, row by row; return the bytes and where each row ends."""
    parts = [_bytes(column) for column in columns]
    lengths = np.stack([length for _, length in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for i, (data, length) in enumerate(parts):
        shift = ends[:, i] - np.cumsum(length)
        out[np.arange(len(data)) + np.repeat(shift, length)] = data
    return out, ends[:, -1]


def format_turns(turns: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Formatted bytes, end of each turn in them, characters of each turn, and of its text's start."""
    n = len(turns)
    fixed = lambda text: pa.array([text] * n, pa.string())
    role, text = (escape(pc.fill_null(turns[c].combine_chunks(), "")) for c in ("role", "text"))
    data, ends = assemble([fixed(START), role, fixed(SAY), text, fixed(END)])
    before = len(START) + len(SAY) + pc.utf8_length(role).to_numpy(zero_copy_only=False).astype(np.int64)
    return data, ends, before + pc.utf8_length(text).to_numpy(zero_copy_only=False) + len(END), before


def _conversations(turns: pa.Table, parts: np.ndarray) -> pa.RecordBatch:
    """One row for each run of turns with the same conversation."""
    ids = turns["conv_id"].combine_chunks()
    known = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, (known[1:] != known[:-1]) | (null[1:] != null[:-1])])
    data, ends, chars, before = format_turns(turns)
    last = np.append(first[1:], len(turns)) - 1
    texts = pa.StringArray.from_buffers(
        len(first), pa.py_buffer(np.append(0, ends[last]).astype(np.int32)), pa.py_buffer(data))
    begins = np.cumsum(chars) - chars
    begins -= np.repeat(begins[first], np.diff(np.append(first, len(turns))))
    trained = pc.fill_null(pc.equal(turns["role"], TRAINED_ROLE), False).to_numpy()
    spans = pa.StructArray.from_arrays([
        pa.array((begins + before)[trained], pa.int32()), pa.array((begins + chars - len(END))[trained], pa.int32())], ["start", "end"])
    offsets = np.append(np.cumsum(trained) - trained, trained.sum())[np.append(first, len(turns))]
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(first)), pa.array(parts[:len(first)], pa.int32()), pa.array(last - first + 1, pa.int32()), texts,
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["conv_id", "part", "n_turns", "text", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns. The last conversation of a batch waits for the next, unless it is too large."""
    waiting, part = None, 0
    for batch in batches:
        turns = pa.Table.from_batches([batch])
        if waiting is not None:
            turns = pa.concat_tables([waiting, turns])
        if not len(turns):
            continue
        ids = turns["conv_id"].to_pylist()
        open_from = len(ids) - 1
        while open_from and ids[open_from - 1] == ids[-1]:
            open_from -= 1
        if open_from:
            yield _conversations(turns[:open_from], np.append(part, np.zeros(open_from, int)))
            part = 0
        waiting = turns[open_from:]
        if waiting.nbytes > PART_BYTES:
            yield _conversations(waiting, np.array([part]))
            waiting, part = waiting[:0], part + 1
    if waiting is not None and len(waiting):
        yield _conversations(waiting, np.array([part]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of each conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss`` lists the character ranges of ``text`` to train on: what the assistant says. Null roles and
    texts are empty ones. Rows with the same turn number stay, ordered by role and text; rows without a
    conversation form one of their own. A very long conversation comes in several rows, by ``part``.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    for turn in text.split(START)[1:]:
        role, said = turn.removesuffix(END).split(SAY, 1)
        yield unescape(role), unescape(said)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, whose parts follow one another."""
    at, state, rows = None, None, []

    def close() -> None:
        turns, loss, n_turns, loss_chars, chars = state
        rows.append((at[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    def batch_of() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for conv in batch.to_pylist():
            if at != (conv["conv_id"],):
                if at:
                    close()
                at, state = (conv["conv_id"],), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
            for role, text in read_turns(conv["text"]):
                state[0].update(f"{role}\n{text}\n".encode())
                state[2] += 1
            for span in conv["loss"]:
                text = unescape(conv["text"][span["start"]:span["end"]])
                state[1].update(text.encode())
                state[3] += len(text)
            state[4] += len(conv["text"])
        if rows:
            yield batch_of()
            rows.clear()
    if at:
        close()
        yield batch_of()


def conversation_report(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations: digests of all turns and of the trained text."""
    parts = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(_digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")

"""Helpers that the text operators share."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def on_columns(returns: str) -> Callable:
    """Make a function of Arrow arrays one of columns. Its type is parsed on call, when a session exists.

    It is marked as non-deterministic, which keeps Spark from evaluating it again for a filter on its result.
    """
    def wrap(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        @functools.wraps(function)
        def call(*columns: Column | str) -> Column:
            return F.arrow_udf(function, returns).asNondeterministic()(*columns)

        return call

    return wrap


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is an empty one."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: White space as the split patterns of byte-level BPE vocabularies see it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Letters of words that are cut from the punctuation behind them.
LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
STOPS = ",.;:!?"
#: Splits a text only where those patterns always split it too.
CHUNK = re.compile(f" ?[{LETTERS}]+(?![^{SPACE}{STOPS}])|[{STOPS}]+(?![^{SPACE}])"
                   f"| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the ids of chunks that were seen before.

    ``encode_chunks`` turns a list of distinct chunks into their ids, as little-endian unsigned
    32-bit integers. About ``limit`` chunks are remembered, so memory stays bounded; beyond it those
    go that no text has held for longest.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], limit: int = 400_000, longest: int = 64):
        self.encode_chunks, self.limit, self.longest = encode_chunks, limit, longest
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, a few texts at a time."""
        for at in range(0, len(texts), 64):
            split = [CHUNK.findall(text) for text in texts[at:at + 64]]
            if len(self.known) > self.limit // 2:
                self.known, self.older = {}, self.known
            known, older = self.known, self.older
            coded = [list(map(known.get, chunks)) for chunks in split]
            gaps = [[i for i, ids in enumerate(parts) if ids is None] for parts in coded]
            unknown = {chunks[i] for chunks, places in zip(split, gaps) for i in places}
            found = {chunk: older[chunk] for chunk in unknown if chunk in older}
            new = [chunk for chunk in unknown if chunk not in found]
            found.update(zip(new, self.encode_chunks(new)))
            known.update((chunk, ids) for chunk, ids in found.items() if len(chunk) <= self.longest)
            for chunks, parts, places in zip(split, coded, gaps):
                for i in places:
                    parts[i] = found[chunks[i]]
                yield b"".join(parts)

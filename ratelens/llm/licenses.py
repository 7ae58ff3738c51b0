"""License scan: ordered signature rules over whole texts.

A text is lower-cased (A-Z only) and cut into words; the rules of ``license_rules`` run over
those words. Each rule is gated by a keyword, so that most texts never meet a regex. Finds
that lie inside a find of a better tier, or inside a longer find of the same tier, are
dropped; the phrases in ``ALWAYS`` are reported at every place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.llm import license_rules
from ratelens.llm.texts import on_columns, utf8

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: How sure a find of each tier is: exact names, families, hints.
CONFIDENCE = (1.0, 0.8, 0.4)

FINDS = "struct<n_words:bigint,finds:array<struct<label:string,first:bigint,last:bigint,confidence:double,always:boolean>>>"


@lru_cache(maxsize=1)
def _rules() -> dict[bytes, list[tuple[int, str, re.Pattern]]]:
    """Rules by keyword; tier -1 marks phrases that are always reported."""
    by_keyword = defaultdict(list)
    whole_words = "(?<= )(?:{})(?= )".format
    for tier, table in enumerate((license_rules.EXACT, license_rules.FAMILY, license_rules.HINT)):
        for line in table.strip().splitlines():
            label, keyword, pattern = line.split(" | ")
            by_keyword[keyword.encode()].append((tier, label, re.compile(whole_words(pattern).encode())))
    for phrase, label in license_rules.ALWAYS.items():
        by_keyword[phrase.encode()].append((-1, label, re.compile(whole_words(phrase).encode())))
    return dict(by_keyword)


def _outermost(spans: np.ndarray, tiers: np.ndarray) -> np.ndarray:
    """Which spans lie in no span of a better tier and in no other span of their own."""
    kept = np.zeros(len(spans), bool)
    better = np.empty((0, 2), np.int64)
    for tier in np.unique(tiers):
        own = np.flatnonzero(tiers == tier)
        own = own[np.lexsort((-spans[own, 1], spans[own, 0]))]
        starts, ends = spans[own].T
        if len(better):
            at = np.searchsorted(better[:, 0], starts, side="right") - 1
            own = own[(at < 0) | (better[at, 1] < ends)]
            starts, ends = spans[own].T
        before = np.maximum.accumulate(np.concatenate([[-1], ends]))[:-1]
        own = own[ends > before]
        kept[own] = True
        better = np.concatenate([better, spans[own]])
        better = better[np.argsort(better[:, 0], kind="stable")]
        better[:, 1] = np.maximum.accumulate(better[:, 1])
    return kept


def find_licenses(text: bytes) -> tuple[int, list[dict]]:
    """Number of words, and the finds of one text by first word."""
    words = WORD.findall(text.lower())
    line = b" " + b" ".join(words) + b" "
    found = [
        (tier, label, m.start(), m.end())
        for keyword, rules in _rules().items() if keyword in line
        for tier, label, pattern in rules
        for m in pattern.finditer(line)
    ]
    if not found:
        return len(words), []
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    tiers = np.array([f[0] for f in found])
    spans = np.searchsorted(blanks, np.array([f[2:] for f in found])) - 1
    kept = tiers < 0
    ranked = np.flatnonzero(~kept)
    kept[ranked] = _outermost(spans[ranked], tiers[ranked])
    finds = [
        {"label": found[i][1], "first": int(spans[i, 0]), "last": int(spans[i, 1]),
         "confidence": CONFIDENCE[max(tiers[i], 0)], "always": bool(tiers[i] < 0)}
        for i in np.flatnonzero(kept)
    ]
    return len(words), sorted(finds, key=lambda f: (f["first"], f["last"], f["label"]))


@on_columns(FINDS)
def license_finds(text: pa.Array) -> pa.Array:
    found = [find_licenses(t) for t in utf8(text)]
    return pa.array([{"n_words": n, "finds": f} for n, f in found], _ARROW)


_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("finds", pa.list_(pa.struct([
        ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
        ("confidence", pa.float64()), ("always", pa.bool_()),
    ]))),
])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words`` and ``finds`` (label, first and last word, confidence).

    A null text counts as an empty one, which has no words and no finds. Every row gives one
    row, repeated ids included; other columns are not read. ``last`` is the last word of the find.
    """
    scanned = docs.select(F.col(id_col).alias("id"), license_finds(F.col(text_col)).alias("scan"))
    return scanned.select(F.col("id").alias(id_col), "scan.n_words", "scan.finds")


def joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Labels and places of each scanned document, from the output of ``scan_licenses``."""
    base = F.filter("finds", lambda f: f["always"])
    return found.select(
        id_col, "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["first"]).alias("last_word"),
        joined(base["label"]).alias("base_labels"),
        joined(F.col("finds.label")).alias("labels"),
        F.coalesce(F.array_max("finds.confidence"), F.lit(0.0)).alias("score"),
    )

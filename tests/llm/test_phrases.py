"""Phrase search against a plain version, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratelens.llm import phrases
from tests.llm import plain


def _plain(docs, items):
    """Per document: words, words inside phrases, items found."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(plain.LOWER))
    owners = {}
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size and item is not None else 0):
            owners.setdefault(tuple(words[at:at + size]), set()).add(str(item))
    out = []
    for _, text in docs:
        words, hit, found = split(text), set(), set()
        for phrase, held_by in owners.items():
            for at in range(len(words) - len(phrase) + 1):
                if tuple(words[at:at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    found |= held_by
        out.append((len(words), len(hit), sorted(found)))
    return sorted(out)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["the", "Of", "été", "x9", "oak", "日本"]) + rng.choice(["", "", ",", "-"]) for _ in range(n))
    items = [(i, text(rng.randint(8, 30))) for i in range(30)] + [(40, "one short"), (41, None), (42, "?!"), (None, "lost words"), (3, "the of the")]
    items.append(items[5])
    docs = [(i, text(rng.randint(0, 60)) + " / " + items[i % 30][1].upper() + " " + text(9)) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "One  SHORT"), (63, "lost words " * 3), (63, "one"), (None, "one short one short")]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash")), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part_bytes, block", [(phrases.PART_BYTES, phrases.PHRASES_PER_BLOCK), (400, 50)])
def test_exact_phrases(tables, monkeypatch, part_bytes, block):
    docs, items, doc_table, item_table = tables
    monkeypatch.setattr(phrases, "PHRASES_PER_BLOCK", block)
    found = phrases.find_items(phrases.build_index(doc_table, part_bytes=part_bytes), item_table)
    got = found.select("n_words", phrases.n_covered(F.col("spans")), "items").collect()
    assert sorted(tuple(r) for r in got) == _plain(docs, items)


def test_empty_tables(tables):
    _, _, docs, items = tables
    assert phrases.contamination_report(phrases.find_items(phrases.build_index(docs), items.limit(0))).where("contaminated OR n_hit > 0").count() == 0
    assert phrases.find_items(phrases.build_index(docs.limit(0)), items).count() == 0


def test_index_of_a_large_task_is_held_in_pieces(spark):
    text = F.repeat(F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(999)), lambda n: n + F.col("id"))), 400)
    index = phrases.build_index(spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text")), part_bytes=1 << 20)
    files = [pq.ParquetFile(name.removeprefix("file://")).metadata for name in index.inputFiles()]
    groups = [file.row_group(g).total_byte_size for file in files for g in range(file.num_row_groups)]
    assert sum(groups) > 30 << 20 and max(groups) < 12 << 20


def test_words_near_their_place_match_with_slack(spark):
    docs = spark.createDataFrame([(1, "a quick brown and very lazy fox"), (2, "quick lazy"), (3, "fox"), (4, "the quick brown lazy fox")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "quick brown lazy fox")], "item_id long, text string")
    spans = lambda slack: {r.id: [tuple(s) for s in r.spans] for r in phrases.find_items(phrases.build_index(docs), items, slack).collect() if r.spans}
    assert spans(0) == {4: [(1, 4)]}
    assert spans(2) == {1: [(1, 6)], 4: [(1, 4)]}


def test_lists_are_intersected_across_document_ends():
    sizes, text = np.array([2, 3]), ["a", "b", "a", "b", "c"]
    terms = pa.array(["a", "b", "c"])
    found = phrases.find_in_part(sizes, terms, np.array([2, 2, 1]), np.array([0, 3, 1, 4, 5]), pa.array(["b a", "a b", "a b c", "z"]))
    assert sorted(zip(*(x.tolist() for x in found))) == [(1, 0, 0, 1), (1, 1, 0, 1), (2, 1, 0, 2)] and len(text) == sizes.sum()

"""Periodic runs against a plain search over all periods, on made-up texts."""

import random

from ratelens.llm import periodic


def _plain(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(words[at:at + length - p] == words[at + p:at + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    rng = random.Random(6)
    texts = []
    for _ in range(500):
        words = rng.choices("aAbéc"[:rng.randint(1, 5)], k=rng.randint(0, 50))
        at = rng.randint(0, len(words))
        words[at:at] = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(0, 7)
        texts.append(words)
    return texts


def test_runs_equal_a_search_over_all_periods(monkeypatch):
    texts = _texts()
    for size in (periodic.TREE_WORDS, 20):
        monkeypatch.setattr(periodic, "TREE_WORDS", size)
        found = periodic.find_runs([[w.encode() for w in t] for t in texts])
        assert [[tuple(run) for run in runs.tolist()] for runs in found] == [_plain(t) for t in texts]


def test_every_row_comes_back_with_its_runs_and_text(spark):
    texts = [*map(" ".join, _texts()[:80]), None, "", " \n\t", "go " * 5, "go\n" * 6, "x y " * 5000 + "z", "x y " * 5000 + "z"]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _plain(words) if len(words) < 1000 else [(0, 10000, 2)]
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((i // 2, runs, " ".join(w for at, w in enumerate(words) if at not in gone)))
    found = [(r.id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.with_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic.run_report(periodic.with_runs(docs.limit(0))).count() == 0


def test_the_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "x " + "b c " * 4 + "y " + "d e " * 4), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:6] for r in periodic.run_report(periodic.with_runs(docs)).collect()}
    assert rows == {1: (3, 7, 8, 2, 4000), 2: (0, None, None, None, None)}

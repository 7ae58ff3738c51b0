"""Spelling variants against a comparison of all words, on made-up texts."""

import random
import re
from collections import Counter

from ratelens.llm import spellings
from tests.llm import plain


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(plain.LOWER)) if len(w) >= 5)
    n = {word: times for word, times in n.items() if times >= 3}
    near = {word: [other for other in n if _near(word, other)] for word in n}
    form = {word: min(others, key=lambda o: (-n[o], o)) for word, others in near.items() if others}
    form = {word: best for word, best in form.items() if n[best] >= 2 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}


def _texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(150)] + ["Receive", "recieve", "receve", "x" * 300, "x" * 301]
    texts = [" ".join(rng.choices(words, [1 / (i % 40 + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    return [*texts, None, "", "receive,RECEIVE;receiveāreceive×receive 日本receive", texts[0], "÷" * 9, "aaaaa " * 40 + "aaaab " * 20 + "aaabb " * 9 + "aabbb " * 3]


def test_variants_equal_a_comparison_of_all_words(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spellings.spelling_variants(docs).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _plain(texts)
    assert spellings.spelling_variants(docs.limit(0)).count() == 0


def test_long_lists_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", 40)
    monkeypatch.setattr(spellings, "DICTIONARY_GRAMS", 300)
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(5, 8))) + "ing" for _ in range(400)})
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")
    found = [(r.a, r.b) for r in spellings.near_words(table).collect()]
    assert len(found) == len({frozenset(p) for p in found})
    assert {frozenset(p) for p in found} == {frozenset((a, b)) for a in words for b in words if a < b and _near(a, b)}


def test_one_change_never_affects_both_grams_looked_up():
    rng = random.Random(4)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(5, 9))) for _ in range(300)]
    dictionary = dict(Counter(f"^{w}$"[at:at + size] for w in words for size in (3, 4) for at in range(len(w) + 3 - size)).most_common(60))
    for word in words:
        grams = spellings.decompose(word, dictionary)
        left, right = spellings.probes(grams, dictionary)
        assert left + len(grams[left][1]) <= right

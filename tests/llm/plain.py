"""Plain, slow versions of the corpus operators, to compare results with."""

import hashlib
import re
import string
from collections import Counter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
              for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})))


def quality(text):
    text = text or ""
    words = BLANK.findall(text)
    lines = [x for x in text.split("\n") if BLANK.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def shingle_set(text):
    words = BLANK.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups(texts):
    """Component of each id, by comparing all pairs that share a shingle."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    seen = set()
    for ids in holders.values():
        for x, a in enumerate(ids):
            for b in ids[x + 1:]:
                if (a, b) not in seen:
                    seen.add((a, b))
                    both = len(sets[a] & sets[b])
                    if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                        low, high = sorted((root(a), root(b)))
                        parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def without_repeats(texts):
    """Per id: words, words removed, digest of the rest."""
    split = {i: BLANK.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][at:at + 13]), i)
    out = {}
    for i, words in split.items():
        gone = {j for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < i for j in range(at, at + 13)}
        out[i] = (len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def secrets(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    count = Counter(f[2] for f in found)
    return (count["assign"], count["access"], count["hex"], sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))))


def best(vectors, is_query, k=5):
    import math
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return sorted(out)

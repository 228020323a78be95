"""Plain versions of the corpus operators for small tables: whole results by direct definition."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    """Lower-case ASCII letters only."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


def unigram_scores(docs: list[tuple]) -> dict:
    tokens = {i: [*SPACED.findall(lower(t)), None] for i, t in docs}
    counts = Counter(w for i, own in tokens.items() if fold(i, 7) != 2 for w in own)
    total, types = sum(counts.values()), len(counts)
    return {i: (fold(i, 7) == 2, len(own), sum(counts[w] > 0 for w in own), total, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own)) for i, own in tokens.items()}


def contamination(docs: list[tuple], items: list[tuple]) -> dict:
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        size = min(13, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[a : a + size])].add(item)
    sizes, out = {len(w) for w in windows}, {}
    for i, text in docs:
        words = ALPHANUMERIC.findall(lower(text))
        hit, found = set(), set()
        for size in sizes:
            for a in range(len(words) - size + 1):
                if own := windows.get(tuple(words[a : a + size])):
                    hit.update(range(a, a + size))
                    found |= own
        ids = sorted(str(x) for x in found if x is not None)
        out[i] = (len(words), len(hit), len(ids), sha(",".join(ids)), len(hit) > 0 and 20 * len(hit) >= len(words))
    return out


def near_duplicates(docs: list[tuple]) -> dict:
    sets = {}
    for i, text in docs:
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = defaultdict(list)
    for i, own in sets.items():
        for s in own:
            where[s].append(i)
    pairs = {(a, b) for own in where.values() for a in own for b in own if a < b}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def repeated_passages(docs: list[tuple], size: int = 35) -> dict:
    words = {i: SPACED.findall(t or "") for i, t in docs}
    counts = Counter(tuple(own[a : a + size]) for own in words.values() for a in range(len(own) - size + 1))
    out = {}
    for i, own in words.items():
        gone = {p for a in range(len(own) - size + 1) if counts[tuple(own[a : a + size])] > 1 for p in range(a, a + size)}
        out[i] = (len(own), len(gone), sha(" ".join(w for p, w in enumerate(own) if p not in gone)))
    return out


def quality(text: str | None) -> tuple:
    words = SPACED.findall(text or "")
    windows = Counter(tuple(words[a : a + 5]) for a in range(len(words) - 4))
    repeated = {p for a in range(len(words) - 4) if windows[tuple(words[a : a + 5])] > 1 for p in range(a, a + 5)}
    lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def phrases(text: str | None) -> tuple:
    words = ALPHANUMERIC.findall(lower(text))
    found = []
    for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")):
        own = phrase.split()
        found += [(a, label) for a in range(len(words)) if words[a : a + len(own)] == own]
    starts = [a for a, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str | None) -> list[str]:
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m)]


def mix_targets(sizes: dict, weights: dict) -> dict:
    """Targets by source: shares by weight, at most three times a source's size."""
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        weight = sum(w for s, w in weights.items() if s not in fixed)
        over = {s for s, w in weights.items() if s not in fixed and weight and rest * w / weight > 3 * sizes[s]}
        if not over:
            return {s: float(fixed.get(s, rest * w / weight if weight else 0)) for s, w in weights.items()}
        fixed |= {s: 3 * sizes[s] for s in over}

"""Plain versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import re
from collections import defaultdict

UPPER = {c: c + 32 for c in range(65, 91)}


def lower(text: str | None) -> str:
    return (text or "").translate(UPPER)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def near_groups(rows: list[tuple[int, str | None]], percent: int = 80) -> list[tuple[int, int, int]]:
    """(id, number of shingles, smallest linked id) by comparing every pair that shares a shingle."""
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for shingle in s:
            holders[shingle].append(i)
    pairs = {(a, b) for held in holders.values() for a in held for b in held if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def benchmark_hits(text: str | None, items: list[tuple[int, str | None]], window: int = 10):
    """(number of words, words inside a window, sorted item ids)."""
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = find(text), set(), set()
    places = defaultdict(list)
    for length in range(1, window + 1):
        for i in range(len(words) - length + 1):
            places[tuple(words[i : i + length])].append(i)
    for item, item_text in items:
        w = find(item_text)
        length = min(window, len(w))
        for i in range(len(w) - length + 1) if w else ():
            for at in places.get(tuple(w[i : i + length]), ()):
                hit.update(range(at, at + length))
                found.add(str(item))
    return len(words), len(hit), sorted(found)

"""The corpus jobs' results, worked out row by row in plain Python for small tables."""

from __future__ import annotations

import hashlib
import re
import string
from itertools import combinations

import numpy as np

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str | None) -> list[str]:
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def components(ids: list, links: list[tuple]) -> dict:
    """The least id that links reach from each id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text: str | None) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if 0 < len(found) < 5:
        return frozenset([tuple(found)])
    return frozenset(zip(*(found[k:] for k in range(5))))


def near_duplicates(docs: list[tuple]) -> list[tuple]:
    """(doc_id, n_shingles, component_id, kept) of (doc_id, text) rows."""
    sets = [shingles(t) for _, t in docs]
    links = [(docs[a][0], docs[b][0]) for a, b in combinations(range(len(docs)), 2)
             if sets[a] and sets[b] and 4 * min(len(sets[a]), len(sets[b])) >= 3 * max(
                 len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = components([i for i, _ in docs], links)
    return [(i, len(s), least[i], least[i] == i) for (i, _), s in zip(docs, sets)]


def near_vectors(rows: list[tuple]) -> list[tuple]:
    """(vec_id, n_links, component_id, kept) of (vec_id, embedding, label) rows."""
    units = {}
    for n, (_, vector, label) in enumerate(rows):
        if label is not None and vector is not None and all(x is not None for x in vector):
            v = np.array(vector, dtype=np.float64)
            if len(v) and np.isfinite(v).all() and v.any():
                v = v / np.abs(v).max()
                units.setdefault((label, len(v)), []).append((n, v / np.linalg.norm(v)))
    count, links = [0] * len(rows), []
    for group in units.values():
        at, matrix = [n for n, _ in group], np.stack([v for _, v in group])
        for a, b in np.argwhere(np.triu(matrix @ matrix.T >= 0.98, 1)):
            links.append((rows[at[a]][0], rows[at[b]][0]))
            count[at[a]] += 1
            count[at[b]] += 1
    least = components([r[0] for r in rows], links)
    return [(r[0], c, least[r[0]], least[r[0]] == r[0]) for r, c in zip(rows, count)]


def contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) of (doc_id, text) rows."""
    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own and item is not None else 0):
            windows.setdefault(size, {}).setdefault(tuple(own[k:k + size]), set()).add(item)
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size, known in windows.items():
            for k in range(len(own) - size + 1):
                if items_here := known.get(tuple(own[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= items_here
        out.append((doc, len(own), len(hit), len(found), sha256(",".join(sorted(map(str, found)))),
                    bool(hit)))
    return out


def _luhn(digits: str) -> bool:
    turned = [int(d) for d in reversed(digits)]
    return sum(turned[::2] + [sum(divmod(2 * d, 10)) for d in turned[1::2]]) % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Spans of the fixed kinds, by kind and start."""
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, holds in kinds
            for m in re.finditer(pattern, text or "") if holds(m[0])]


def licences(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels)."""
    own = words(text)
    places = [(k, label) for phrase, label in (
        (["mit", "license"], "mit"), (["apache", "license"], "apache"),
        (["general", "public", "license"], "gpl"))
        for k in range(len(own)) if own[k:k + len(phrase)] == phrase]
    starts = [k for k, _ in places]
    return (len(own), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))

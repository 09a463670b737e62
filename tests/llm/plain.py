"""Brute-force reference implementations shared across tests."""

import math
import re
from collections.abc import Callable, Sequence


def words(text: str | None, fold_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def id_order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def connected_components(items: Sequence, has_edge: Callable) -> list[frozenset[int]]:
    """Return, for each item, the indices of all items in its connected component."""
    components = [frozenset([i]) for i in range(len(items))]
    for a in range(len(items)):
        for b in range(a):
            if b not in components[a] and has_edge(items[a], items[b]):
                merged = components[a] | components[b]
                for i in merged:
                    components[i] = merged
    return components


def levenshtein(a: str, b: str) -> int:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]

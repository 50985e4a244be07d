"""Synthetic text generators and pure-Python reference implementations of the corpus operators."""

import random
import re
import string
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"x{rng.randrange(10**6)}"
    return edited


def shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(
    sets: dict[int, set], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if 100 * min(len(sets[a]), len(sets[b]))
        >= threshold_pct * max(len(sets[a]), len(sets[b]), 1)
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}

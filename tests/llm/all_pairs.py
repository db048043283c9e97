"""Brute-force Python reference implementation and test data for near-duplicate detection."""

from __future__ import annotations

import random
from itertools import combinations

from tests.llm.corpus import apply_random_edits, make_prose


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + n]) for start in starts)


def brute_force_similar_pairs(
    texts: dict[int, str], n: int = 5, percent: int = 75
) -> list[tuple]:
    shingle_sets = {
        doc_id: ngrams
        for doc_id, text in texts.items()
        if (ngrams := shingles(text, n))
    }
    return [
        (id_a, id_b, overlap / (len(a) + len(b) - overlap))
        for (id_a, a), (id_b, b) in combinations(sorted(shingle_sets.items()), 2)
        if 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst, *_ in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate a near-duplicate test corpus keyed by document ID.

    Includes pairs of varying length, a large cluster of edited copies, a chain of cumulative
    edits, shared boilerplate and edge cases.
    """
    rng = random.Random(1)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "words two",
        "É",
        "é",
        "x " * 99,
    ]
    for size in (6, 12, 20, 35, 36, 37, 67, 70, 130, 260, 30_000):
        original = make_prose(rng, size)
        texts += [
            original,
            original.upper(),
            apply_random_edits(rng, original, size // 40 + 1),
        ]
        texts.append(" ".join(original.split()[: 4 + (size - 4) * 3 // 4]))
    cluster_text, chain_text, template = (
        make_prose(rng, 120),
        make_prose(rng, 150),
        make_prose(rng, 60),
    )
    texts += [cluster_text] * 20 + [
        apply_random_edits(rng, cluster_text, rng.randint(1, 7)) for _ in range(120)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(25)]
    texts += [f"{template} {make_prose(rng, rng.randint(1, 40))}" for _ in range(60)]
    return dict(zip(rng.sample(range(-50, 5000), len(texts)), texts))

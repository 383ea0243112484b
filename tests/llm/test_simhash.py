"""Groups of close fingerprints, against plain Python that compares all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ledgerstream.llm import queries, simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[k: k + size]).encode(), 42) for k in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def check(spark, rows, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = smallest_reachable(prints, 3)
    assert {tuple(r)[:3] for r in rows} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=5), st.integers(0, 5), st.randoms(use_true_random=False))
def test_bit_planes_find_all_close_pairs(centres, radius, rng):
    prints = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(rng.randrange(1, 60))]
    rng.shuffle(prints)
    cut = rng.randrange(len(prints) + 1)
    stops = np.array([cut] * cut + [len(prints)] * (len(prints) - cut))
    found = {(int(i), int(j)) for a, b in simhash.close_pairs(np.array(prints, np.uint64), stops, radius) for i, j in zip(a, b)}
    assert found == {(i, j) for i, j in combinations(range(len(prints)), 2)
                     if (i < cut) == (j < cut) and (prints[i] ^ prints[j]).bit_count() <= radius}

"""Fingerprint groups against all pairs; components on awkward shapes."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from boxflow.llm.components import component_roots
from boxflow.llm.simhash import fingerprint, fingerprint_links, simhash_groups


def grouped(pairs: list[tuple[int, int]], nodes: set[int]) -> set[frozenset[int]]:
    group = {n: {n} for n in nodes}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def test_fingerprint_is_the_majority_of_shingle_bits():
    words = "The  quick\tbrown fox jumps over the quick brown fox".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint("THE  quick\tbrown fox jumps over the QUICK brown fox") == expected
    assert fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    random.seed(distance)
    prints = {0, 2**64 - 1, *(random.getrandbits(64) for _ in range(40))}
    for _ in range(300):
        near = random.choice(sorted(prints))
        for _ in range(random.randint(1, 3)):
            near ^= 1 << random.randrange(64)
        prints.add(near)
    signed = {int(np.uint64(p).astype(np.int64)) for p in prints}
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = [(r.a, r.b) for r in fingerprint_links(frame, distance).collect()]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    assert grouped(links, signed) == grouped(near, signed)


def test_groups_take_the_smallest_id(spark, texts):
    found = simhash_groups(texts(spark, ["a b c d", None, "A b c  d", "", "something else altogether", "a b c d"])).collect()
    assert {r.id: r.component for r in found} == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4, 5: 0}
    assert simhash_groups(texts(spark, ["a"]).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 301), (301, 300)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    by_root: dict[int, set[int]] = {}
    for node, root in roots.items():
        by_root.setdefault(root, set()).add(node)
    assert sorted(map(sorted, by_root.values())) == [list(range(61)), list(range(100, 160)), [300, 301]]
    assert component_roots(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0

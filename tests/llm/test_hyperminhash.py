"""Groups of near copies against comparing every pair of sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pulsemark.llm import hyperminhash


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def grouped(rows: list[tuple]) -> dict:
    sets = {key: shingle_set(text) for key, text in rows}
    of = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and of[a] != of[b]:
                old, new = max(of[a], of[b]), min(of[a], of[b])
                of = {k: new if v == old else v for k, v in of.items()}
    return {key: (len(sets[key]), of[key], of[key] == key) for key in sets}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 9, 60, 300]))] for _ in range(40)]
    texts = [" ".join(b) for b in base] + [edited(rng, b, max(1, len(b) // 90)) for b in base for _ in range(2)]
    crowd = [f"c{i}" for i in range(120)]  # near copies of one text that are often too far from each other
    texts += [edited(rng, crowd, rng.choice([1, 2, 3, 4])) for _ in range(150)]
    drift = list(crowd)
    for _ in range(12):  # each step is close to the one before only
        drift = edited(rng, drift, 2).split()
        texts.append(" ".join(drift))
    texts += [None, "", " \n", "one", "One", "one two", "one two three", "ONE  two\nthree", "x " * 30_000, "x " * 40]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_comparing_all_pairs(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, key string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in hyperminhash.near_duplicates(table).collect()}
    assert found == grouped(rows)


def test_missing_and_repeated_keys(spark):
    text = "a b c d e f g h"
    table = [(5, text), (5, text), (None, text), (None, "q r s t"), (None, None), (7, None)]
    found = hyperminhash.near_duplicates(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 6, 5, True), (5, 6, 5, True), (None, 6, 5, False), (None, 2, None, True), (None, 0, None, True), (7, 0, 7, True)], key=str)
    assert hyperminhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_estimate_the_similarity_of_short_and_long_sets():
    rng = np.random.default_rng(1)
    for size in (6, 40, 700, 20_000):
        near = []
        for _ in range(30):
            pool = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            cut = len(pool) // 10
            sets = [pool[cut:], pool[: len(pool) - cut]]
            a, b = hyperminhash.sketches(sets)
            near.append(hyperminhash.likeness(a[None], b[None], np.array([len(sets[0])]))[0] - (len(pool) - 2 * cut) / len(pool))
        assert abs(np.mean(near)) < 0.02


def test_unlike_sets_are_unlike_but_for_chance():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 63, 3000).astype(np.uint64)) for _ in range(400)]
    registers = hyperminhash.sketches(sets)
    equal = (registers[::2] == registers[1::2]).mean()
    assert abs(equal - hyperminhash.chance(np.array([3000]))[0]) < 3e-4

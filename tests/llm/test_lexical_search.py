"""Ranked search against scoring every text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pulsemark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(key, Counter(terms(text))) for key, text in docs]
    texts, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    in_texts = Counter(t for _, c in held for t in c)
    found = []
    for item, text in queries:
        scores = []
        for key, counts in held:
            m, score = 75 + 25 * sum(counts.values()) * texts // max(total, 1), 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * in_texts[t] + 1)))
                    score += weight * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, key is None, key))
        found += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, " ... "), (703, "Émile, ÉMILE émile"), (704, docs[3][1]), (705, docs[3][1]), (None, docs[3][1]),
             (706, "w1 " * 20_000)]
    queries = [(i, docs[i * 9][1]) for i in range(40)] + [(3, docs[27][1].upper()), (50, None), (51, "nowhere"), (52, "w1 w1 w1 w2"), (53, "émile")]
    return docs, queries


@pytest.mark.parametrize("k", [1, 5, 2000])
def test_search_equals_scoring_everything(spark, texts, k):
    docs, queries = texts
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5)
    found = lexical_search.search(table, spark.createDataFrame(queries, "item_id long, text string"), k)
    order = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(ranked(docs, queries, k), key=order)


def test_query_sets_are_searched_one_by_one(spark, texts, monkeypatch):
    docs, queries = texts
    monkeypatch.setattr(lexical_search, "QUERIES", 20)
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert Counter(map(tuple, found.collect())) == Counter(ranked(docs, queries, 3))


def test_bounds_rule_out_most_texts(spark, texts):
    docs, (query,) = [d for d in texts[0] if d[1]], [lexical_search.terms_of(texts[0][5][1].encode())]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).cache()
    counts = Counter(t for _, text in docs for t in set(lexical_search.terms_of(text.encode())) if t in query)
    work = lexical_search.Workload([query], counts, len(docs), sum(len(terms(t)) for _, t in docs))
    best, scored = lexical_search.Best(1, 3), []
    for row in lexical_search.add_bounds(index, work).collect() * 2:
        scored.append(lexical_search.search_block(row.asDict(), work, best))
    matching = sum(any(t.encode() in query for t in terms(text)) for _, text in docs)
    assert scored[0] <= matching and scored[1] < matching / 4


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_files_give_one_block_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical_search, "run_folder", lambda *_: str(tmp_path))
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('w', id % 7) AS text").coalesce(1)
    lexical_search.search(docs, spark.createDataFrame([(1, "w1")], "item_id long, text string"))
    for name in ("index", "bounds-0"):
        groups = [pq.ParquetFile(f).metadata for f in (tmp_path / name).glob("*.parquet")]
        assert sum(m.num_rows for m in groups) == sum(m.num_row_groups for m in groups) > 2

"""Corpus operators against plain Python versions, on small made-up tables
with nulls, empty and long texts, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import math
import pickle
import re
import struct
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulsemark.llm import (byte_pairs, imatch, language, mixing, neighbours, pitman_yor, private_data, quality, shards,
                           simhash, token_files)
from pulsemark.session import run_folder

# Made-up texts: the personal data in them belongs to nobody.
LONG = "lorem ipsum, dolor sit amet! " * 9000
TEXTS = ["the cat sat on the mat and the dog sat on the log", "the cat sat on the mat and the dog sat on the log",
         "der Hund und die Katze sitzen auf der Matte und schlafen", None, "", "   \n\t ", "12 + 34 = 46 !!", "a", "né à Zürich\x1c!",
         LONG, LONG + "x", "write to ann.b@mail.example.org or +1 (555) 010-2233 now", "don't STOP <|endoftext|> now"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string, shard int, size string"


def rows(texts=TEXTS):
    langs = {0: "en", 1: "en", 2: "de", 11: "en"}
    return [(i * 3 + 1, t, langs.get(i), [None, "b", "a"][i % 3], len(t or ""), "x", "y", 5, "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_languages(docs, empty):
    model = language.train(docs, min_rate=1e-4)
    found = {r.row.doc_id: r for r in language.identify(docs, model).collect()}
    assert found[1].lang_pred == "en" and found[7].lang_pred == "de" and len(found) == len(TEXTS)
    assert all(found[i * 3 + 1].lang_pred == "und" for i in (3, 4, 5, 6)) and all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train(empty)
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_language_votes_are_corrected_for_false_positives():
    rng = np.random.default_rng(0)
    slots = (rng.random((1, 1 << 10)) < 0.5).astype(np.uint64)
    model = language.LanguageFilter(["xx"], slots, np.array([0.25]), 0)
    raw = rng.integers(97, 123, 40_000).astype(np.uint8)
    assert abs(language.votes(model, raw, np.array([0, len(raw)]))[0, 0]) < 2500


def test_texts_in_unknown_languages_are_dropped(spark):
    known = ["the house on the hill was built in 1999 and is still there", "das Haus auf dem Berg wurde 1999 gebaut und steht noch"]
    unknown = "дом на холме был построен в 1999 году и стоит там до сих пор"
    table = spark.createDataFrame([(i, known[i % 2], ["en", "de"][i % 2], "a", 9) for i in range(40)] + [(99, unknown, None, "a", 9)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept == set(range(40))


def test_short_texts_and_unlabelled_tables_are_kept(spark):
    known = ["the house on the hill was built in 1999 and is still there", "das Haus auf dem Berg wurde 1999 gebaut und steht noch"]
    short = ["ok", "a", "Hi", "Zxq", "Oslo", "Kyoto jazz"]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, known[i % 2], ["en", "de"][i % 2], "a", 9) for i in range(40)] + [(100 + i, t, None, "a", 9) for i, t in enumerate(short)]
    table = spark.createDataFrame(rows, schema)
    assert corpus_pipeline.keep_known_languages(spark, table, "").count() == len(rows)
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows)


def test_rows_without_an_id_and_odd_columns_pass_the_pipeline(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve", "alpha beta gamma delta epsilon zeta"]
    table = spark.createDataFrame([(None, texts[0], "a", 1, 2), (5, texts[1], "a", 3, 4), (5, texts[2], "a", 5, 6), (None, "x y", None, 7, 8)],
                                  "doc_id long, text string, source string, copies int, copy int")
    assert corpus_pipeline.drop_near_duplicates(spark, table, "").count() == 4
    mixed = corpus_pipeline.mix_to_weights(spark, table, "")
    assert mixed.columns == table.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in table.collect()}
    assert mixed.filter("doc_id is null").count() > 0


def test_the_encoder_keeps_a_word_once_and_knows_it_with_any_tail():
    definition = token_files.read_tokenizer()
    coder, plain = token_files.WordEncoder(definition), Tokenizer.from_str(definition)
    for text in ("storm, storm gale. gale., flood", "flood, storm. gale ., Storm,", "ember., ember, ember"):
        assert coder.encode([text.encode()])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    letters = "abcdefghij"
    words = " ".join("q" + "".join(letters[int(d)] for d in str(n)) for n in range(100_000, 150_000)).encode()
    tracemalloc.start()
    try:
        coder.encode([words])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / 50_000 < 200


def test_token_files_round_trip(spark, docs, empty):
    definition = token_files.read_tokenizer()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    path = f"{run_folder(spark, 'test-tokens')}/files"
    token_files.write_token_files(docs.union(docs.filter("doc_id = 1")), path, definition)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts, start = {r[0]: r[1] for r in rows()}, 0
    assert [r.doc_id for r in found] == sorted([*texts, 1])
    for r in found:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, path, only=[7, 999]).collect()] == [7]
    token_files.write_token_files(empty, path + "-none", definition)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_byte_pairs_round_trip(docs, empty):
    ranks = byte_pairs.read_ranks()
    coder = byte_pairs.encoding(ranks)
    found = by_id(byte_pairs.decode(byte_pairs.encode(docs, ranks, keep=("doc_id", "ids")), ranks))
    for key, text, *_ in rows():
        ids = coder.encode_ordinary(text or "")
        assert bytes(found[key].ids) == struct.pack(f"<{len(ids)}I", *ids) and bytes(found[key].decoded) == (text or "").encode()
    odd = " \n\n x" * 40_000 + "y" * 70_000 + "  9 " * 30_000
    assert byte_pairs.ids_of(odd, coder).tolist() == coder.encode_ordinary(odd)
    assert byte_pairs.encode(empty, ranks).count() == 0


def test_scores_and_base_scores(docs, empty):
    trained = (F.col("doc_id") % 2) == 1
    words = {r[0]: (r[1] or "").encode().lower().split() + [b""] for r in rows()}
    counts = Counter(w for key, text in words.items() if key % 2 for w in text)
    total, distinct = sum(counts.values()), len(counts)
    found = by_id(pitman_yor.score_texts(docs, trained))
    for key, text in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in text)
        assert (found[key].n_tokens, found[key].n_known, found[key].train_tokens) == (
            len(text), sum(w in counts for w in text), total)
        assert found[key].base_score == pytest.approx(base) and found[key].score < 0
    assert pitman_yor.score_texts(empty, trained).count() == 0
    assert pitman_yor.score_texts(docs, F.lit(False)).count() == len(TEXTS)


def test_rare_words_have_contexts_of_their_own(spark):
    common = "the of and to in " * 400
    table = spark.createDataFrame([(i, f"{common} apple pie {common} plum jam") for i in range(1, 9)]
                                  + [(0, "apple pie plum jam"), (9, "apple jam plum pie")], "doc_id long, text string")
    found = by_id(pitman_yor.score_texts(table, F.col("doc_id").between(1, 8)))
    assert found[0].score > found[9].score + 2 and found[0].base_score == pytest.approx(found[9].base_score)


@pytest.mark.parametrize("node_tokens", [2 << 20, 40])
def test_restaurants_give_probabilities(docs, monkeypatch, node_tokens):
    monkeypatch.setattr(pitman_yor, "NODE_TOKENS", node_tokens)
    table = docs.filter("doc_id not in (28, 31)").coalesce(1)
    answers, sums = pitman_yor.train(pitman_yor.tokenize(table, F.lit(True)))
    found = [(r.kind, pickle.loads(r.data)) for r in answers.collect()]
    seated = sum(float(d[0].sum()) for kind, d in found if kind == "pairs")
    n = np.concatenate([d[0] for kind, d in found if kind == "words"])
    samples = np.concatenate([d[1] for kind, d in found if kind == "words"], axis=2)
    assert (sums["nodes"] > 1) == (node_tokens == 40) and n.sum() == sums["tokens"] and len(n) == sums["words"]
    assert len(samples) == len(sums["samples"]) == pitman_yor.SAMPLES
    for (order, _), (customers, new) in zip(samples, sums["samples"]):
        assert order.sum() + new * (len(n) + 1) == pytest.approx(pitman_yor.CONCENTRATION + customers)
    assert seated + pitman_yor.DISCOUNT * samples[:, 1].mean(axis=0).sum() == pytest.approx(sums["tokens"], rel=1e-5)


def test_tables_are_drawn_as_by_seating_one_customer_after_the_other():
    customers, order, rounds = [12, 3], [0.3, 0.05], 6000
    rng = np.random.default_rng(1)
    tables = [[n] for n in customers]
    plain = np.zeros(2)
    for _ in range(rounds):
        for dish, n in enumerate(customers):
            for _ in range(n):
                sizes = tables[dish]
                sizes[rng.choice(len(sizes), p=np.array(sizes) / sum(sizes))] -= 1
                sizes[:] = [s for s in sizes if s]
                new = (pitman_yor.CONCENTRATION + pitman_yor.DISCOUNT * sum(map(len, tables))) * order[dish]
                weights = np.array([*(s - pitman_yor.DISCOUNT for s in sizes), new])
                at = rng.choice(len(weights), p=weights / weights.sum())
                sizes[at:at + 1] = [sizes[at] + 1] if at < len(sizes) else [1]
        plain += [len(t) / rounds for t in tables]
    drawn, total = np.ones((2, 2000), np.int64), np.zeros(2)
    for _ in range(20):
        for dish, n in enumerate(customers):
            drawn[dish] = pitman_yor.seat(np.full(2000, n), drawn[1 - dish], np.full(2000, order[dish]), rng)
        total += drawn.mean(axis=1) / 20
    assert total == pytest.approx(plain, rel=0.03)


def test_rule_statistics(docs, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    again = "one two three four five six seven eight nine\n" * 3 + " \n x \n x "
    table = docs.sparkSession.createDataFrame(rows([*TEXTS, again]), SCHEMA)
    found = by_id(quality.rule_statistics(table))
    for key, text, *_ in rows([*TEXTS, again]):
        words, windows, lines = word.findall(text or ""), {}, [x for x in (text or "").split("\n") if word.search(x)]
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i:i + 8]), []).append(i)
        covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert quality.train(quality.rule_statistics(docs), labels) is None
    assert quality.judge(quality.rule_statistics(empty), None).count() == 0


def test_forest_finds_what_is_unlike_the_rest():
    rng = np.random.default_rng(1)
    forest = quality.grow(np.concatenate([rng.normal(0, 1, (2000, 3)), rng.normal(8, 1, (20, 3))]))
    assert forest.score(rng.normal(8, 1, (50, 3))).min() > np.quantile(forest.score(rng.normal(0, 1, (500, 3))), 0.9)


def test_base_patterns_match_plain_expressions():
    # Made-up numbers and addresses, some of them broken.
    text = ("a.b@c.d x@y @z.w 1@2.3.4 q@@r.s 1.2.3.4.5.6.7.8 300.1.1.1 001.002.3.255 4111 1111 1111 1111 4111-1111-1111-1112 "
            "+1 (555) 010-2233, +12 +1234567890123456 " + "9" * 5000 + " " + "a" * 5000 + "@b.c")
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
             if all(int(p) < 256 for p in m[0].split("."))]
    want += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
             if 14 <= len(digits(m)) <= 19 and private_data.luhn(digits(m))]
    want += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    assert private_data.base_spans(text) == sorted(want)


def test_fingerprints_tell_edits_from_other_texts(docs, empty):
    terms = imatch.lexicon(docs, least=0.01, most=0.5)
    signed = by_id(imatch.fingerprints(docs.select("doc_id", "text"), terms, {"mark": "text"}))
    assert signed[1].mark == signed[4].mark and signed[10].mark == signed[13].mark == signed[16].mark
    both = imatch.fingerprints(docs.select("doc_id", "text", F.lit("the cat sat").alias("other")), terms, {"a": "text", "b": "other"})
    near = {r[0]: r[1] for r in both.select("doc_id", imatch.likeness("a", "b")).collect()}
    assert all(0 <= x <= 1 for x in near.values()) and near[7] == 0
    assert imatch.lexicon(empty) == [] and imatch.fingerprints(empty.select("text"), [], {"mark": "text"}).count() == 0


def test_each_row_beside_the_next(docs):
    found = by_id(neighbours.with_next(docs.select("doc_id"), "doc_id", {"after": "doc_id"}, blocks=4))
    keys = sorted(found, reverse=True)
    assert [found[k].after for k in keys] == [*keys[1:], keys[0]]


def test_mix_meets_its_targets(spark, empty):
    sized = spark.createDataFrame([(i, ["a", "b", "c", None][i % 4 if i % 3 else 0], 1 + i % 7) for i in range(900)] + [(5000, "z", 0)],
                                  "doc_id long, source string, size long")
    taken = mixing.mix(sized).join(sized.select("doc_id", "size"), "doc_id").cache()
    for r in taken.groupBy("queue").agg(F.first("target").alias("target"), F.first("source_size").alias("all"),
                                        F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert r.target <= 2 * r.all and abs(r.taken - r.target) <= 8
    total = sized.agg(F.sum("size")).first()[0]
    assert taken.select("queue", "target").distinct().agg(F.sum("target")).first()[0] == pytest.approx(1.5 * total)
    assert taken.select("doc_id", "copies").exceptAll(mixing.mix(sized.repartition(7)).select("doc_id", "copies")).count() == 0
    assert mixing.mix(empty.select("doc_id", "source", F.lit(1).alias("size"))).count() == 0
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_fingerprints_and_groups_match_brute_force(spark, docs, empty):
    import xxhash

    rng = np.random.default_rng(4)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, 300)) for _ in range(8)]
    near = [f"{t} extra{i}" for i, t in enumerate(base * 8)]
    texts = [*TEXTS, *near, *base]
    found = by_id(simhash.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA)))
    marks = {}
    for key, text, *_ in rows(texts):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        marks[key] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert found[key].fingerprint == f"{marks[key]:016x}"
    group = {k: k for k in marks}
    for _ in range(8):
        group = {k: min(group[j] for j in marks if (marks[k] ^ marks[j]).bit_count() <= 4) for k in marks}
    assert {k: r.component_id for k, r in found.items()} == group
    assert simhash.near_duplicates(empty).count() == 0


def test_forest_links_everything_within_reach():
    rng = np.random.default_rng(6)
    centre = rng.integers(0, 1 << 63, 3)
    prints = np.unique(np.concatenate([c ^ (1 << rng.integers(0, 62, 200)) ^ (1 << rng.integers(0, 62, 200)) for c in centre]))
    links = simhash.forest(prints, 4)
    assert len(links) == len(prints) - 3
    assert all((a ^ b).bit_count() <= 4 for a, b in links)


def test_shards_are_exact_and_repeatable(docs, empty):
    table = docs.select("doc_id", "shard").union(docs.select("doc_id", "shard"))
    found = shards.shuffle_into_shards(table, 4)
    slots = {}
    for r in found.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [6, 6, 7, 7] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert found.exceptAll(shards.shuffle_into_shards(table.repartition(5), 4)).count() == 0
    assert shards.shuffle_into_shards(empty.select("doc_id"), 4).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(8)
    drawn = [shards.hypergeometric(30, 70, 20, rng) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.4
    assert abs(shards.hypergeometric(3 * 10**12, 10**12, 10**9, rng) / 10**9 - 0.75) < 1e-3
    sent = shards.communication_matrix([5, 0, 9], [7, 7], 1)
    assert sent.sum(axis=0).tolist() == [7, 7] and sent.sum(axis=1).tolist() == [5, 0, 9]


def test_pipeline_stages(spark, docs, empty):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns and kept.filter("text is null").count() == 0
    single = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert {r.doc_id for r in single.collect()} >= {1, 7} and single.filter("doc_id = 4").count() == 0
    final = corpus_pipeline.encode_texts(spark, corpus_pipeline.mix_to_weights(
        spark, corpus_pipeline.mask_private_data(spark, single, ""), ""), "")
    assert final.filter("not intact").count() == 0 and final.count() > 0
    nothing = empty.select(table.columns)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, "").count() == 0

"""A hierarchical Pitman-Yor language model over whole corpora.

What follows each word is a restaurant of its own: tokens are customers, and
tables serve a word each.  A new table orders from the restaurant that all
words share, where the order is a customer in turn, and which itself orders
from a uniform distribution over the words of the training texts and one
outcome for all unknown words.  How many tables serve each word is sampled by
Gibbs.  A word's probability is the average of those that the samples predict.

Texts are tokenized once, into written chunks of many texts with their own
numbering of words.  The model is spread over nodes, whose number grows with
the corpus.  Each pair of words in a row, and each word, has a node by its
hash, so a frequent word's restaurant is spread over all nodes.  In a round,
nodes seat the customers of their pairs in a few sweeps, during which they know
the other nodes' tables as they were at its start, and send the tables of each
word to the word's node, which seats these in the shared restaurant and answers.
A pair seen once always has one table, so only the others take part.  A round's
files replace those of the one before it.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.llm.text import map_texts, slices, utf8
from pulsemark.session import remove_folder, run_folder

#: Stands for the end of a text; no word is empty.
END = b""
CHUNK_BYTES = 16 << 20
#: Tokens of the corpus for each node of the model.
NODE_TOKENS = 2 << 20
#: `seat` relies on this discount.
DISCOUNT, CONCENTRATION = 0.5, 1.0
#: Rounds before the first sample, samples (one for each later round), and sweeps in a round.
BURN_IN, SAMPLES, SWEEPS, SEED = 2, 3, 2, 2
DRAWN_AT_ONCE = 1 << 20
#: Pairs are sent to the nodes, and answers to the chunks, in so many parts one after the other, as they take
#: more room than the texts.
PARTS = 2
#: What nodes and chunks send each other: arrays of a kind, or an amount to be summed up.
MAIL = "to long, sender long, kind string, data binary, amount long"


def _hash(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _planes(codes: np.ndarray) -> bytes:
    """Codes with all their low bytes first, which pack better."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _codes(planes: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, serial = TaskContext.get().partitionId(), count()

    def start() -> tuple:
        return defaultdict(count().__next__), [], [], [], []

    def chunk() -> pa.RecordBatch:
        codes, lengths = np.concatenate(tokens), np.concatenate(sizes)
        trained = np.concatenate(training)
        counts = np.bincount(codes[np.repeat(trained, lengths)], minlength=len(code))
        return pa.RecordBatch.from_arrays([
            pa.array([part << 32 | next(serial)]), pa.array([list(chain.from_iterable(keys))], pa.list_(key_type)),
            pa.array([trained.tolist()]), pa.array([lengths.astype("<i4").tobytes()]), pa.array([_planes(codes)]),
            pa.array([_hash(list(code))]), pa.array([counts])], ["chunk", "keys", "training", "sizes", "tokens", "words", "counts"])

    code, keys, training, sizes, tokens = start()
    held = 0
    for batch in slices(batches, "text"):
        key_type = batch.schema.field("key").type
        texts = [t.lower().split() + [END] for t in batch.column("text").to_pylist()]
        lengths = np.array([len(t) for t in texts])
        tokens.append(np.fromiter(map(code.__getitem__, chain.from_iterable(texts)), np.uint32, lengths.sum()))
        sizes.append(lengths)
        keys.append(batch.column("key").to_pylist())
        training.append(batch.column("training").to_numpy(zero_copy_only=False).astype(bool))
        held += batch.column("text").nbytes
        if held >= CHUNK_BYTES:
            yield chunk()
            code, keys, training, sizes, tokens = start()
            held = 0
    if tokens:
        yield chunk()


def tokenize(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Texts as written chunks; `training` tells which rows the model learns from."""
    rows = docs.select(F.col(key).alias("key"), utf8(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"chunk long, keys array<{kind}>, training array<boolean>, sizes binary, tokens binary, "
              "words array<long>, counts array<long>")
    path = f"{run_folder(docs.sparkSession, 'chunks')}/table"
    map_texts(rows, _chunks, schema).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _mail(rows: list[tuple]) -> pa.Table:
    to, sender, kind, data = zip(*rows) if rows else ((), (), (), ())
    return pa.table([pa.array(to, pa.int64()), pa.array(sender, pa.int64()), pa.array(kind, pa.string()),
                     pa.array([None if isinstance(d, int) else pickle.dumps(d, 5) for d in data], pa.binary()),
                     pa.array([d if isinstance(d, int) else None for d in data], pa.int64())],
                    ["to", "sender", "kind", "data", "amount"])


def _read(mail: pa.Table) -> dict[str, dict[int, tuple]]:
    """The arrays by kind and sender."""
    found = defaultdict(dict)
    for sender, kind, data in zip(*(mail.column(c).to_pylist() for c in ("sender", "kind", "data"))):
        found[kind][sender] = pickle.loads(data)
    return found


def _joined(parts: Iterator[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _deal(keys: np.ndarray, nodes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each node that has any of `keys`, and their places in ascending order of
    the keys.  These are hashes, of which every node has an equal range."""
    order = np.argsort(keys)
    high = (keys[order].view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(32)
    ends = np.searchsorted(high * np.uint64(nodes) >> np.uint64(32), np.arange(nodes + 1).astype(np.uint64))
    for i in np.flatnonzero(np.diff(ends)):
        yield int(i), order[ends[i]: ends[i + 1]]


def _steps(places: np.ndarray) -> np.ndarray:
    """Ascending places as the small steps between them; `cumsum` gives them back."""
    steps = np.diff(places, prepend=0)
    return steps.astype(np.min_scalar_type(int(steps.max(initial=0))))


def _pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    c = contexts.view(np.uint64)
    return ((c ^ c >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + words.view(np.uint64)).view(np.int64)


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct pairs of a context and the word after it, and each token's pair.
    Every text ends with an end, which is so the context of the next one's first word."""
    before = np.concatenate([tokens[-1:], tokens[:-1]]).astype(np.int64)
    pairs, place = np.unique(before << 32 | tokens, return_inverse=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, place


def _ask(nodes: int, part: int) -> Callable:
    """Tell the nodes of a part what a chunk has, which is also what it will need to know."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, training, sizes, tokens, words, counts in zip(*batch.columns):
                words, counts = words.values.to_numpy(), counts.values.to_numpy()
                contexts, nexts, place = _pairs(_codes(tokens))
                learnt = np.repeat(training.values.to_numpy(zero_copy_only=False), np.frombuffer(sizes.as_buffer(), "<i4"))
                n = np.bincount(place[learnt], minlength=len(nexts)).astype(np.int32)
                contexts, nexts, chunk = words[contexts], words[nexts], chunk.as_py()
                for node, at in _deal(_pair_keys(contexts, nexts), nodes):
                    if node % PARTS == part:
                        yield from _mail([(node, chunk, "pairs", (contexts[at], nexts[at], n[at]))]).to_batches()
                for node, at in _deal(words, nodes):
                    if node % PARTS == part:
                        yield from _mail([(node, chunk, "words", (words[at], counts[at]))]).to_batches()

    return run


def _count(nodes: int) -> Callable:
    """Sum up what chunks have, and tell the words' nodes about the tables there are at least."""
    def run(key: tuple, mail: pa.Table) -> pa.Table:
        node, found = key[0].as_py(), _read(mail)
        words, place = np.unique(_joined(w for w, _ in found["words"].values()), return_inverse=True)
        n = np.bincount(place, _joined(c for _, c in found["words"].values()), len(words)).astype(np.int64)
        out, start = [(node, node, "vocabulary", (words, n)), (node, node, "all tokens", int(n.sum())),
                      (node, node, "all words", int((n > 0).sum()))], 0
        for chunk, (asked, _) in found["words"].items():
            out.append((node, chunk, "asked words", (_steps(place[start: start + len(asked)]),)))
            start += len(asked)

        contexts, nexts, seen = (_joined(p[i] for p in found["pairs"].values()) for i in range(3))
        _, first, place = np.unique(_pair_keys(contexts, nexts), return_index=True, return_inverse=True)
        n, start = np.bincount(place, seen, len(first)).astype(np.int64), 0
        for chunk, (asked, _, _) in found["pairs"].items():
            out.append((node, chunk, "asked pairs", (_steps(place[start: start + len(asked)]),)))
            start += len(asked)
        contexts, nexts = contexts[first], nexts[first]
        out.append((node, node, "counts", (n.astype(np.int32),)))
        for kind, some in (("single", n == 1), ("several", n > 1)):
            here, at = np.unique(np.concatenate([contexts[some], nexts[some]]), return_inverse=True)
            dealt = list(_deal(here, nodes))
            rank = np.empty(len(here), np.int32)
            rank[_joined(p for _, p in dealt)] = np.arange(len(here))
            context, word = rank[at[:some.sum()]], rank[at[some.sum():]]
            ends = np.cumsum([0, *(len(p) for _, p in dealt)])
            served, opened = (np.bincount(x, minlength=len(here)).astype(np.int32) for x in (word, context))
            for i, (home, p) in enumerate(dealt):
                a, b = ends[i], ends[i + 1]
                out.append((home, node, kind, (here[p], served[a:b], opened[a:b])))
            if kind == "several":
                homes = {home: (int(ends[i]), int(ends[i + 1])) for i, (home, _) in enumerate(dealt)}
                out.append((node, node, "seats", (context, word, n[some].astype(np.int32), len(here), homes)))
        return _mail(out)

    return run


def _settle(key: tuple, mail: pa.Table) -> pa.Table:
    """A node's words: tables of pairs seen once, and the places of the words that each node has in other pairs."""
    node, found = key[0].as_py(), _read(mail)
    words, _ = found["vocabulary"][node]
    served, opened = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for here, word, context in found["single"].values():
        at = np.searchsorted(words, here)
        served[at] += word
        opened[at] += context
    places = {sender: np.searchsorted(words, here).astype(np.int32) for sender, (here, _, _) in found["several"].items()}
    return _mail([(node, node, "home", (served, opened, places, found["vocabulary"][node][1] > 0))])


def seat(customers: np.ndarray, others: np.ndarray, order: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables the `customers` of each dish take, given the number
    of `others`, tables of other dishes in the same restaurant, and the chance
    that a new table orders the dish.

    With a discount of a half, all ways to seat n customers at t + 1 tables weigh
    4 (n - t) / ((2n - t - 1) t) times those at t tables.  The chances so have one
    peak, and only numbers within eight deviations of it are looked at."""
    tables = np.minimum(customers, 1)
    some = np.flatnonzero(customers > 1)
    n, first, p = customers[some].astype(float), CONCENTRATION + DISCOUNT * others[some], order[some]
    low, high = np.ones(len(n)), n.copy()
    many = np.flatnonzero(n > 16)
    m, f, q = n[many], first[many], p[many]
    b, c = 2 * m - 1 - 4 * q * (m * DISCOUNT - f), 4 * q * m * f
    peak = np.clip(2 * c / (b + np.sqrt(np.maximum(b * b - 4 * (1 - 4 * q * DISCOUNT) * c, 0))), 1, m - 0.5)
    bend = 1 / (m - peak) - 1 / (2 * m - peak - 1) + 1 / peak - DISCOUNT / (f + DISCOUNT * peak)
    reach = 8 / np.sqrt(np.maximum(bend, 1 / m)) + 8
    low[many], high[many] = np.maximum(np.floor(peak - reach), 1), np.minimum(np.ceil(peak + reach), m)
    width = np.exp2(np.ceil(np.log2(high - low + 1))).astype(np.int64)
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        for at in np.array_split(rows, 1 + len(rows) * w // DRAWN_AT_ONCE):
            t, m = low[at, None] + np.arange(w - 1), n[at, None]
            times = np.maximum(m - t, 0) / ((2 * m - t - 1) * t).clip(1) * (first[at, None] + DISCOUNT * t) * 4 * p[at, None]
            if w == 2:
                tables[some[at]] = 1 + (rng.random(len(at)) * (1 + times[:, 0]) > 1)
                continue
            with np.errstate(divide="ignore"):
                weight = np.concatenate([np.zeros((len(at), 1)), np.log(times).cumsum(axis=1)], axis=1)
            chance = np.exp(weight - weight.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[some[at]] = low[at] + (chance <= rng.random((len(at), 1)) * chance[:, -1:]).sum(axis=1)
    return tables


def _seat_shared(turn: int, all_tables: int, outcomes: int) -> Callable:
    """Seat the tables of all restaurants as customers of the shared one."""
    def run(key: tuple, home: pa.Table, mail: pa.Table) -> pa.Table:
        if not home.num_rows:
            return _mail([])
        node, found = home.column("to")[0].as_py(), _read(mail)
        served, opened, places, known = _read(home)["home"][node]
        for sender, parts in found["several"].items():
            served[places[sender]] += parts[-2]
            opened[places[sender]] += parts[-1]
        tables, samples = found["shared"].get(node, (known.astype(np.int64), []))
        rng = np.random.default_rng([SEED, turn, node, 0])
        now, order = all_tables, np.full(len(served), 1 / outcomes)
        for _ in range(SWEEPS):
            seated = seat(served, now - tables, order, rng)
            now, tables = now + int(seated.sum() - tables.sum()), seated
        order = (served - DISCOUNT * tables).astype(np.float32)
        if turn > BURN_IN:
            samples = [*samples, (order, opened.astype(np.float32))]
        return _mail([(node, node, "shared", (tables, samples)),
                      (node, node, "all customers", int(served.sum())), (node, node, "all tables", int(tables.sum())),
                      *((sender, node, "orders", (order[at], opened[at].astype(np.int32))) for sender, at in places.items())])

    return run


def _seat_pairs(turn: int, customers: int, all_tables: int, outcomes: int) -> Callable:
    """Seat the customers of each pair, given where all others sit."""
    def run(key: tuple, seats: pa.Table, mail: pa.Table) -> pa.Table:
        if not seats.num_rows:
            return _mail([])
        node, found = seats.column("to")[0].as_py(), _read(mail)
        context, word, n, size, homes = _read(seats)["seats"][node]
        order, opened = np.zeros(size), np.zeros(size, np.int64)
        for home, (a, b) in homes.items():
            order[a:b], opened[a:b] = found["orders"][home]
        new = (CONCENTRATION + DISCOUNT * all_tables) / outcomes
        tables, total = found["tables"].get(node, (np.ones(len(n), np.int32), np.zeros(len(n), np.float32)))
        rng, now = np.random.default_rng([SEED, turn, node, 1]), customers
        for _ in range(SWEEPS):
            chance = np.maximum(order + new, new) / (CONCENTRATION + now)
            seated = seat(n, opened[context] - tables, chance[word], rng)
            more, tables = seated - tables, seated
            order += np.bincount(word, more, size)
            opened += np.bincount(context, more, size).astype(np.int64)
            now += int(more.sum())
        if turn >= BURN_IN:
            total = total + tables.astype(np.float32) / SAMPLES
        served, opened = (np.bincount(x, tables, size).astype(np.int32) for x in (word, context))
        return _mail([(node, node, "tables", (tables, total)),
                      *((home, node, "several", (served[a:b], opened[a:b])) for home, (a, b) in homes.items())])

    return run


def _answer(key: tuple, mail: pa.Table) -> pa.Table:
    """Tell each chunk about its pairs and words."""
    node, found = key[0].as_py(), _read(mail)
    (counts,), (_, n) = found["counts"][node], found["vocabulary"][node]
    seated = counts - DISCOUNT * (counts > 0)
    seated[counts > 1] = counts[counts > 1] - DISCOUNT * found["tables"][node][1]
    samples = found["shared"][node][1]
    samples = np.array([[order, opened] for order, opened in samples])
    out = [(chunk, node, "pairs", (seated[steps.cumsum(dtype=np.int64)].astype(np.float32),))
           for chunk, (steps,) in found["asked pairs"].items()]
    for chunk, (steps,) in found["asked words"].items():
        at = steps.cumsum(dtype=np.int64)
        out.append((chunk, node, "words", (n[at], samples[:, :, at])))
    return _mail(out)


def train(chunks: DataFrame) -> tuple[DataFrame, dict]:
    """Learn from all training texts of `chunks`; returns what each chunk needs to know, and sums over the corpus."""
    spark, folder = chunks.sparkSession, run_folder(chunks.sparkSession, "restaurants")
    # What a finished step has shuffled is written by then, and only takes up disk.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")

    def written(mail: DataFrame, name: str) -> DataFrame:
        mail.write.mode("append").partitionBy("kind").option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(MAIL).parquet(f"{folder}/{name}").select("to", "sender", "kind", "data", "amount")

    def of(mail: DataFrame, *kinds: str) -> DataFrame:
        return mail.filter(F.col("kind").isin(*kinds))

    def total(mail: DataFrame, *kinds: str) -> list[int]:
        sums = dict(of(mail, *kinds).groupBy("kind").agg(F.sum("amount")).collect())
        return [sums.get(k, 0) for k in kinds]

    size = chunks.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    nodes = 1 + size // 4 // NODE_TOKENS
    for part in range(PARTS):
        asked = chunks.select("chunk", "training", "sizes", "tokens", "words", "counts").mapInArrow(_ask(nodes, part), MAIL)
        counted = written(asked.groupBy("to").applyInArrow(_count(nodes), MAIL), "counted")
    fixed = written(of(counted, "vocabulary", "single", "several").groupBy("to").applyInArrow(_settle, MAIL), "homes")
    # With no fewer partitions than a shuffle has, what stays at a node isn't sent again in each round.
    parts = max(nodes, int(spark.conf.get("spark.sql.shuffle.partitions")))
    homes, seats = (t.repartition(parts, "to").persist() for t in (fixed, of(counted, "seats")))
    tokens, words = total(counted, "all tokens", "all words")
    all_tables, outcomes, tables, shared, samples = words, words + 1, of(counted, "several"), None, []
    for turn in range(BURN_IN + SAMPLES + 1):
        mail = tables if shared is None else of(tables, "several").union(of(shared, "shared"))
        shared = written(homes.groupBy("to").cogroup(mail.groupBy("to")).applyInArrow(
            _seat_shared(turn, all_tables, outcomes), MAIL), f"shared-{turn}")
        customers, all_tables = total(shared, "all customers", "all tables")
        if turn > BURN_IN:
            samples.append((customers, (CONCENTRATION + DISCOUNT * all_tables) / outcomes))
        if turn:
            remove_folder(spark, f"{folder}/shared-{turn - 1}")
        if turn < BURN_IN + SAMPLES:
            mail = of(shared, "orders").union(of(tables, "tables"))
            tables = written(seats.groupBy("to").cogroup(mail.groupBy("to")).applyInArrow(
                _seat_pairs(turn, customers, all_tables, outcomes), MAIL), f"tables-{turn}")
            if turn:
                remove_folder(spark, f"{folder}/tables-{turn - 1}")
    homes.unpersist()
    seats.unpersist()
    for name in ("homes", *(f"counted/kind={kind}" for kind in ("seats", "single", "several"))):
        remove_folder(spark, f"{folder}/{name}")
    counted = spark.read.schema(MAIL).parquet(f"{folder}/counted").select(*counted.columns)
    known = of(counted, "counts", "vocabulary", "asked pairs", "asked words").union(of(tables, "tables")).union(of(shared, "shared"))
    return known.groupBy("to").applyInArrow(_answer, MAIL), {"nodes": nodes, "tokens": tokens, "words": words, "samples": samples}


def score_texts(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row `key`, training, n_tokens (its words and an end), n_known
    (those in the training texts), train_tokens, base_score and score.

    score is the log10 probability of the text; base_score is that of a model
    which adds one to each word's count and knows no context.  A null or empty
    text is just an end.  Rows where `training` is null are not learnt from;
    with no row to learn from, every token is unknown.  Other columns are left out."""
    chunks = tokenize(docs, training, text, key)
    answers, sums = train(chunks)
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def run(_: tuple, whole: pa.Table, mail: pa.Table) -> pa.Table:
        row, found = {n: whole.column(n)[0] for n in whole.column_names}, _read(mail)
        sizes = np.frombuffer(row["sizes"].as_buffer(), "<i4")
        tokens = _codes(row["tokens"])
        words = row["words"].values.to_numpy()
        contexts, nexts, place = _pairs(tokens)
        counts, seated = np.zeros(len(words), np.int64), np.zeros(len(nexts))
        samples = np.zeros((SAMPLES, 2, len(words)), np.float32)
        for node, at in _deal(words, sums["nodes"]):
            counts[at], samples[:, :, at] = found["words"][node]
        for node, at in _deal(_pair_keys(words[contexts], words[nexts]), sums["nodes"]):
            seated[at] = found["pairs"][node][0]
        chance = seated
        for (order, opened), (customers, new) in zip(samples, sums["samples"]):
            order = (order + new) / (CONCENTRATION + customers)
            chance += (CONCENTRATION + DISCOUNT * opened[contexts]) * order[nexts] / SAMPLES
        chance /= CONCENTRATION + counts[contexts]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        add = lambda values: np.add.reduceat(values, starts)
        base = np.log10((counts + 1) / (sums["tokens"] + sums["words"] + 1))
        return pa.table([row["keys"].values, row["training"].values, pa.array(sizes.astype(np.int64)),
                         pa.array(add((counts > 0).astype(np.int64)[tokens])), pa.array(np.full(len(sizes), sums["tokens"])),
                         pa.array(add(base[tokens])), pa.array(add(np.log10(chance)[place]))], names)

    schema = (f"`{key}` {kind}, training boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    path = f"{run_folder(docs.sparkSession, 'scores')}/table"
    texts = chunks.select("chunk", "keys", "training", "sizes", "tokens", "words")
    for part in range(PARTS):
        mine = lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(PARTS)) == part
        texts.filter(mine("chunk")).groupBy("chunk").cogroup(answers.filter(mine("to")).groupBy("to")).applyInArrow(
            run, schema).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)

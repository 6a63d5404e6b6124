"""I-Match document fingerprints over randomised lexicons.

Terms in a band of inverse document frequency make up the lexicon: common
terms say little about a text, rare ones change with every edit.  A
fingerprint hashes the text's distinct lexicon terms as a whole, then those
that fall into each of several random subsets of the lexicon.  An edit changes
only the subsets that hold one of the changed terms.  The subsets keep from an
eighth to a 512th of the lexicon, so texts of any length have some that hold
only one or two of their terms; the share of those that two texts agree on is
close to the share of terms they have in common.

The lexicon is bounded whatever the size of the corpus: a text with t distinct
terms can bring at most t terms to a share of `least` of all texts, so there
are at most (mean t) / `least`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.llm.text import map_texts, slices, utf8

#: A term's share of all texts must lie in this band.
LEAST, MOST = 1 / 1000, 1 / 10
#: Share of the lexicon in each random subset.
SCALES, EACH = (1 / 8, 1 / 32, 1 / 128, 1 / 512), 12
RATES = np.repeat(SCALES, EACH)
ABSENT = "----"
#: Distinct terms that a task counts before it hands its counts on.
COUNTED = 1_000_000


def _common_terms(least: float):
    """Terms that are common enough in some part of a partition.

    A term with a share of `least` of all texts has that share in at least one
    part, however the texts are divided, so no term of the band is missed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = Counter(), 0

        def common() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([t for t, n in counts.items() if n >= least * texts], pa.binary())], ["term"])

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(set(text.lower().split()))
                texts += 1
            if len(counts) > COUNTED:
                yield common()
                counts, texts = Counter(), 0
        yield common()

    return run


def _count_terms(terms: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = set(terms), Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(wanted.intersection(text.lower().split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         ["term", "n"])

    return run


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> list[bytes]:
    """The terms whose share of all texts lies in the band, in order.

    Counts are exact: a first pass finds the candidates, a second counts them."""
    texts = docs.select(utf8(text).alias("text"))
    candidates = [r.term for r in map_texts(texts, _common_terms(least), "term binary").distinct().toLocalIterator()]
    candidates = [bytes(c) for c in candidates]
    total = docs.count()
    counted = map_texts(texts, _count_terms(candidates), "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return sorted(bytes(r.term) for r in counted.filter(F.col("n").between(least * total, most * total)).collect())


class Signer:
    """Makes fingerprints with one lexicon."""

    def __init__(self, terms: list[bytes], seed: int = 5):
        self.at = {t: i for i, t in enumerate(terms)}
        self.hashes = np.array([xxhash.xxh64_intdigest(t, seed) for t in terms], np.uint64)
        draws = np.random.default_rng(seed).random((len(terms), len(RATES)))
        self.member = (draws < RATES).astype(np.uint64)

    def sign(self, text: bytes) -> str:
        terms = set(text.lower().split())
        found = np.array(sorted(self.at[t] for t in terms & self.at.keys()), np.int64)
        if not len(found):
            # Nothing to compare by subsets; equal sets of words still agree as a whole.
            return f"{xxhash.xxh64_intdigest(b' '.join(sorted(terms))):016x}" + ABSENT * len(RATES)
        hashes, member = self.hashes[found], self.member[found]
        parts = (hashes[:, None] * member).sum(axis=0, dtype=np.uint64) >> np.uint64(48)
        present = member.any(axis=0)
        return f"{xxhash.xxh64_intdigest(hashes.tobytes()):016x}" + "".join(
            f"{p:04x}" if here else ABSENT for p, here in zip(parts.tolist(), present))


def fingerprints(docs: DataFrame, terms: list[bytes], texts: dict[str, str]) -> DataFrame:
    """`docs` with a fingerprint column for each text column: `texts` maps the
    new names to the text columns, which are left out of the result.

    Null and empty texts have the fingerprint of no terms."""
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]
    schema = docs.select(*kept, *[F.lit("").alias(name) for name in texts]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(terms)
        for whole in batches:
            for batch in slices([whole], next(iter(texts))):
                known: dict[bytes, str] = {}
                signed = []
                for name in texts:
                    column = batch.column(name).to_pylist()
                    known |= {t: signer.sign(t) for t in set(column) - known.keys()}
                    signed.append(pa.array([known[t] for t in column], pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *signed], [*kept, *texts])

    return map_texts(docs.select(*kept, *[utf8(column).alias(name) for name, column in texts.items()]), run, schema)


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprints are, 0 to 1: of the lexicon subsets that hold
    a term of either text, the share on which they agree; 1 if all terms agree.

    The sparsest subsets tell most, if at least a third of them hold a term."""
    part = lambda c, i: F.substring(F.col(c), 17 + 4 * i, F.lit(4))
    best = F.lit(None).cast("double")
    for scale in reversed(range(len(SCALES))):
        places = F.sequence(F.lit(scale * EACH), F.lit(scale * EACH + EACH - 1))
        agree = F.size(F.filter(places, lambda i: (part(a, i) == part(b, i)) & (part(a, i) != ABSENT)))
        either = F.size(F.filter(places, lambda i: (part(a, i) != ABSENT) | (part(b, i) != ABSENT)))
        enough = EACH // 3 if scale else 1
        best = F.coalesce(best, F.when(either >= enough, agree / F.greatest(either, F.lit(1))))
    return F.when(F.substring(a, 1, 16) == F.substring(b, 1, 16), 1.0).otherwise(F.coalesce(best, F.lit(0.0)))

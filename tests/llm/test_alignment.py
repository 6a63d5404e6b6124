"""Links and groups of two tokenizers against a plain walk over both token lists."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulsemark.llm import alignment, byte_pairs
from pulsemark.session import run_folder

# Made-up texts; the last ones hold what one of the tokenizers would change, or a special token's name.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "", None, " ", "  \n\n x \t y ", "né à Zürich 1999!", "日本語のテキスト と English",
         "a" * 500 + " b" * 3000, "so▁called", "stop <|endoftext|> </s> now", "tail  \n", "é  x"]


def walked(text: str | None) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Both tokenizers' ids, the linked pairs of ids and the groups of one text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    content = alignment.piece_coder(alignment.read_pieces())[1]
    ranks = byte_pairs.encoding(byte_pairs.read_ranks(name=alignment.RANKS))
    if not text:
        return [], [], [], ""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    if b"".join(content[i] for i in b) != (" " + text).encode():
        return [], [], [], ""
    spans = []
    for ids, width in ((a, lambda i: len(ranks.decode_single_token_bytes(i))), (b, lambda i: len(content[i]))):
        ends = np.cumsum([width(i) for i in ids]).tolist()
        spans.append(list(zip([0, *ends[:-1]], ends)))
    links, at = [], 0
    for i, (start, end) in zip(a, spans[0]):
        while at and spans[1][at - 1][1] > start:
            at -= 1
        while at < len(b) and spans[1][at][0] < end:
            if spans[1][at][1] > start:
                links.append((i, b[at]))
            at += 1
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups, before = [], 0
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, span) if before < e <= cut) for ids, span in zip((a, b), spans)))
        before = cut
    return a, b, links, ";".join(groups)


@pytest.fixture(scope="module")
def aligned(spark):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, slice int")
    path = f"{run_folder(spark, 'test-alignment')}/texts"
    alignment.align(table.repartition(3), byte_pairs.read_ranks(name=alignment.RANKS), alignment.read_pieces(),
                    keep=("doc_id", "groups")).write.parquet(path)
    return spark.read.parquet(path)


def test_links_and_groups(aligned):
    found = {r.row.doc_id: r for r in alignment.count_links(aligned).collect()}
    expected = {i: walked(t) for i, t in enumerate(TEXTS)}
    texts_with = Counter(pair for _, _, links, _ in expected.values() for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in texts_with.items():
        highest[a] = max(highest[a], n)
    assert len(found) == len(TEXTS) and expected[0][2]
    for i, (a, b, links, groups) in expected.items():
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (len(a), len(b), len(links), groups), TEXTS[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(texts_with[x] for x in links)
        assert r.n_best == sum(texts_with[x] == highest[x[0]] for x in links)


def test_words_are_forgotten_beyond_their_bound(monkeypatch):
    monkeypatch.setattr(alignment, "WORDS", 3)
    known = alignment.Words(byte_pairs.read_ranks(name=alignment.RANKS), alignment.read_pieces())
    for text in ("one two three four", "five six", "one two"):
        which, (a, b), counts = known.of([text, None])
        assert which.tolist() == [0] and a.tolist() == walked(text)[0] and b.tolist() == walked(text)[1]


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = f"{run_folder(spark, 'test-alignment')}/none"
    alignment.align(none, byte_pairs.read_ranks(name=alignment.RANKS), alignment.read_pieces()).write.parquet(path)
    assert alignment.count_links(spark.read.parquet(path)).count() == 0

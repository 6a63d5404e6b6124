"""Personal data in texts: fixed patterns, and a conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their standard forms.  A linear-chain conditional random field over
the shapes of words finds what they miss: other ways of writing the same, and
credentials.  It is trained from a small labelled table and run only around
words with a digit, an @, an = or one of the words that announce such data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsemark.llm.text import map_texts, slices

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]
#: Words that are decoded at once, padding included; a longer run of words comes alone.
BATCH_WORDS = 8192
Span = tuple[int, int, int]  # start, kind's place in KINDS, end

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the look-behind makes quick for long runs.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
SPACES = "\x20\t\n\v\f\r"
SPACE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: What announces an address or a credential that may be all letters.
CUE = re.compile(r"[(\[]at[)\]]|password|pwd|bearer|token|secret|key|akia", re.IGNORECASE)
MARK = re.compile(rf"[0-9@=]|{CUE.pattern}", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 14 <= m.end() - m.start() and 14 <= len(digits := "".join(DIGIT.findall(m[0]))) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def shape(word: str) -> str:
    """A word's form: A, a and 9 for runs of capitals, other letters and digits."""
    return re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_A-Z]+", "a", re.sub(r"[A-Z]+", "A", word)))


def features(words: list[str]) -> list[list[str]]:
    """For each word, its shape, size and character classes, and the shapes beside it."""
    forms = [shape(w) for w in words]
    shapes = [f[:12] for f in forms]
    sides = ["^", *shapes, "$"]
    digits = [sum(map(w.count, "0123456789")) for w in words]
    return [[f"shape={s}", f"size={min(len(w), 40).bit_length()}", f"digits={min(d, 24)}", f"mixed={sum(map(forms[i].count, 'Aa9')) > 6}",
             f"@={'@' in w}", f"=={'=' in w}", f"link={'://' in w}", f"before={sides[i]}", f"after={sides[i + 2]}",
             f"cue={words[i - 1].lower()[:12] if i else ''}", f"names={m[0].lower() if (m := CUE.search(w)) else ''}"]
            for i, (w, s, d) in enumerate(zip(words, shapes, digits))]


#: Outside, then the first and the following words of each kind.
STATES = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]


@dataclass(frozen=True)
class Field:
    """A trained random field: a weight for each feature and state, and for each pair of states."""

    index: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Weights of each word's states, padded to the longest sequence, and the lengths."""
        lengths = np.array([len(s) for s in sequences])
        out = np.zeros((len(sequences), lengths.max(), len(STATES)))
        for i, words in enumerate(sequences):
            for j, names in enumerate(features(words)):
                out[i, j] = self.emit[[self.index[n] for n in names if n in self.index]].sum(axis=0)
        return out, lengths

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest states of each sequence, by Viterbi over the whole batch."""
        emit, lengths = self.scores(sequences)
        best, back = emit[:, 0], []
        for t in range(1, emit.shape[1]):
            through = best[:, :, None] + self.move
            inside = (t < lengths)[:, None]
            back.append(np.where(inside, through.argmax(axis=1), np.arange(len(STATES))))
            best = np.where(inside, through.max(axis=1) + emit[:, t], best)
        path = [best.argmax(axis=1)]
        for step in reversed(back):
            path.append(step[np.arange(len(step)), path[-1]])
        states = np.stack(path[::-1], axis=1)
        return [s[:n] for s, n in zip(states, lengths)]


def train(examples: list[tuple[list[str], list[str]]], steps: int = 80, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Fit a field to (words, states) by gradient ascent on the likelihood.

    The gradient is what the examples hold less what the field expects, found
    by a forward and a backward pass over all examples at once."""
    found = [features(words) for words, _ in examples]
    index = {n: i for i, n in enumerate(sorted({n for words in found for names in words for n in names}))}
    longest, size = max(map(len, found)), len(STATES)
    seen = np.zeros((len(found), longest, len(index)), np.float32)
    true = np.zeros((len(found), longest, size), np.float32)
    for i, (words, (_, states)) in enumerate(zip(found, examples)):
        for j, (names, state) in enumerate(zip(words, states)):
            seen[i, j, [index[n] for n in names]] = 1
            true[i, j, STATES.index(state)] = 1
    inside = true.sum(axis=2) > 0
    emit, move = np.zeros((len(index), size)), np.zeros((size, size))
    squares = [np.full_like(emit, 1e-6), np.full_like(move, 1e-6)]
    flat = seen.reshape(-1, len(index))
    log_sum = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
    for _ in range(steps):
        score = (flat @ emit.astype(np.float32)).reshape(true.shape).astype(float)
        ahead, after = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(inside[:, t, None], log_sum(ahead[:, t - 1, :, None] + move, 1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after[:, t] = np.where(inside[:, t + 1, None], log_sum(move + (score[:, t + 1] + after[:, t + 1])[:, None], 2), 0)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        state = np.exp(ahead + after - total) * inside[:, :, None]
        pair = np.exp(ahead[:, :-1, :, None] + move + (score + after)[:, 1:, None] - total[..., None]) * inside[:, 1:, None, None]
        grads = (flat.T @ (true - state).reshape(-1, size).astype(np.float32) - decay * len(found) * emit,
                 np.einsum("nta,ntb->ab", true[:, :-1], true[:, 1:]) - pair.sum(axis=(0, 1)) - decay * len(found) * move)
        for weight, grad, square in zip((emit, move), grads, squares):
            square += grad ** 2
            weight += rate * grad / np.sqrt(square)
    return Field(index, emit, move)


def windows(text: str, reach: int = 2) -> Iterator[list[re.Match]]:
    """Runs of words around those with a mark of personal data, with `reach` words on either side."""
    end, run = -1, []
    for mark in MARK.finditer(text):
        if mark.start() < end:
            continue
        start = mark.start()
        for _ in range(reach + 1):  # to the start of this word, then over the words before it
            while start and text[start - 1] in SPACES and text[start] not in SPACES:
                start -= 1
            while start and text[start - 1] in SPACES:
                start -= 1
            while start and text[start - 1] not in SPACES:
                start -= 1
        if run and start <= run[-1].end():
            start = run[-1].end()
        elif run:
            yield run
            run = []
        past = 0
        for word in WORD.finditer(text, start):
            run.append(word)
            past += word.end() > mark.start()
            if past == 1:
                end = word.end()
            if past > reach:
                break
    if run:
        yield run


def spans_of(words: list[re.Match], states: np.ndarray) -> Iterator[Span]:
    """The spans that a window's states mark, without punctuation around them."""
    for i, state in enumerate(states):
        if state % 2 == 0:
            continue
        last = i
        while last + 1 < len(states) and states[last + 1] == state + 1:
            last += 1
        start, end, text = words[i].start(), words[last].end(), words[i].string
        while end > start and text[end - 1] in ".,;:!?\"')]}":
            end -= 1
        while start < end and text[start] in "\"'([{":
            start += 1
        if end > start:
            yield start, int(state) // 2, end


def added_spans(texts: list[str], base: list[list[Span]], field: Field) -> list[list[Span]]:
    """For each text the spans that the field finds and that overlap no base span.
    Numbers without a card's check digit are no cards, whatever their shape."""
    found: list[list[Span]] = [[] for _ in texts]
    todo = [(i, run) for i, text in enumerate(texts) for run in windows(text)]
    todo.sort(key=lambda x: -len(x[1]))
    at = 0
    while at < len(todo):
        part = todo[at: at + max(1, BATCH_WORDS // len(todo[at][1]))]
        at += len(part)
        for (i, run), states in zip(part, field.decode([[w[0] for w in run] for _, run in part])):
            for start, kind, end in spans_of(run, states):
                valid = KINDS[kind] != "card" or luhn("".join(DIGIT.findall(texts[i], start, end)))
                if valid and not any(a < end and start < b for a, _, b in base[i]):
                    found[i].append((start, kind, end))
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_private(docs: DataFrame, field: Field, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, base_spans and spans for every row: kind:start:end joined by commas,
    in code points, by start, then kind.  Other columns are left out.

    `spans` holds the base spans and what the field adds.  A null or empty
    text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [base_spans(t) for t in texts]
            every = [sorted(b + more) for b, more in zip(base, added_spans(texts, base, field))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(map(written, base), pa.string()), pa.array(map(written, every), pa.string())],
                [key, "base_spans", "spans"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, base_spans string, spans string"
    return map_texts(docs.select(key, docs[text].alias("text")), run, schema)


def mask(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """`docs` with every span in `text` replaced by its kind, as in <EMAIL>.

    Texts without personal data, null ones included, stay as they are."""

    def clean(value: str, spans: list[Span]) -> str:
        parts, end = [], 0
        for start, kind, stop in spans:
            if start >= end:
                parts += [value[end:start], f"<{KINDS[kind].upper()}>"]
            end = max(end, stop)
        return "".join(parts) + value[end:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(text).to_pylist()
            known = [t or "" for t in texts]
            base = [base_spans(t) for t in known]
            done = [None if t is None else clean(t, sorted(b + more))
                    for t, b, more in zip(texts, base, added_spans(known, base, field))]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(done, batch.schema.field(at).type))

    return map_texts(docs, run, docs.schema)

"""Finding personal data with a semi-Markov conditional random field.

Exact patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual form. A semi-Markov model finds more: it scores whole candidate
spans by what they look like as a whole and chooses boundaries and kinds
together. It learns from spans of the patterns in a bounded sample of the
documents, partly rewritten in other forms or replaced by look-alikes such as
dates, prices and version numbers.

Only words with a digit or ``@`` and their neighbours can be part of a span, so
all other text is passed over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# Documents the model learns from, at most, and runs of words taken from them.
TRAINING_DOCS = 2000
TRAINING_RUNS = 500
# Parts (runs of letters or digits, and single marks) of a span, and of a run of words
# to learn from. Longer runs are searched as a whole, so many parts at a time.
SPAN_PARTS = 12
# Characters of the longest span the model considers; longer ones are none of its kinds.
SPAN_CHARS = 100
RUN_PARTS = 24
STEPS, RATE, PENALTY = 120, 0.3, 1e-3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Tried only where a number begins: a match never starts within one.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_PART = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
_BLANK = re.compile(r"\s")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from their ``@`` on, so that long words without one cost nothing."""
    end = 0
    for at in re.finditer("@", text):
        domain = _DOMAIN.match(text, at.start()) if at.start() >= end else None
        start = at.start()
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at.start():
            end = domain.end()
            yield start, 0, end


def exact_spans(text: str) -> list[Span]:
    """Personal data in its usual form, as ``(start, kind, end)`` in order."""
    if not _HINT.search(text):
        return []
    found = list(_emails(text))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def runs(text: str, most: int | None = None) -> Iterator[list[tuple[int, int]]]:
    """Parts of neighbouring words that hold a digit or ``@``, as ``(start, end)``.

    Runs of over ``most`` parts, if given, are cut.
    """
    parts: list[tuple[int, int]] = []
    last = 0
    for hint in _HINT.finditer(text):
        if hint.start() < last:
            continue
        start = hint.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        blank = _BLANK.search(text, hint.start())
        end = blank.start() if blank else len(text)
        if parts and start - last > 1:
            yield parts
            parts = []
        for m in _PART.finditer(text, start, end):
            if len(parts) == most:
                yield parts
                parts = []
            parts.append(m.span())
        last = end
    if parts:
        yield parts


def span_features(span: str, before: str, after: str) -> list[float]:
    """What a candidate span looks like as a whole."""
    digits = sum(map(str.isdigit, span))
    letters = sum(map(str.isalpha, span))
    groups = re.findall(r"[0-9]+", span)
    numbers = span.split(".")
    return [1.0, span.count("@") == 1, bool(letters), bool(digits), digits == len(span),
            "@" in span and "." in span.rpartition("@")[2], len(numbers) == 4 and all(
                p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in numbers if p.isascii()) and span.isascii(),
            9 <= digits <= 11, 12 <= digits <= 19, digits >= 12 and span.isascii() and luhn("".join(groups)),
            span[0] == "+", span[0] == "(" or "(" in span and ")" in span, len(groups) in (3, 4), len(span) <= 3,
            not span[-1].isalnum(), before.isalnum() or after.isalnum(), before in "+(@." and before != "",
            after in "@." and after != "", any(c.isspace() for c in span),
            [len(g) for g in groups[-3:]] == [3, 3, 4]]


def candidates(text: str, parts: list[tuple[int, int]], first: int = 0) -> np.ndarray:
    """Features of all spans by last part and length: ``(RUN_PARTS, SPAN_PARTS, features)``.

    Last parts are those from ``first`` on. Spans of over ``SPAN_CHARS``
    characters have no features: they score 0, like no span.
    """
    width = len(span_features("x", "", ""))
    out = np.zeros((RUN_PARTS, SPAN_PARTS, width), np.float32)
    for last, (_, end) in enumerate(parts[first:first + RUN_PARTS], first):
        for length in range(min(SPAN_PARTS, last + 1)):
            start = parts[last - length][0]
            if end - start > SPAN_CHARS:
                break
            out[last - first, length] = span_features(text[start:end], text[start - 1:start] if start else "",
                                                      text[end:end + 1])
    return out


def _log_add(values: list[np.ndarray]) -> np.ndarray:
    return np.logaddexp.reduce(np.stack(values), axis=0)


def _marginals(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability of each span and kind, from scores ``(runs, parts, lengths, kinds)``.

    A part outside spans scores 0. Sums over all divisions of a run are built up
    from the left and from the right.
    """
    count, parts, lengths, _ = scores.shape
    whole = np.logaddexp.reduce(scores, axis=3)
    left = [np.zeros(count)]
    for t in range(parts):
        left.append(_log_add([left[t], *(left[t - d] + whole[:, t, d] for d in range(min(lengths, t + 1)))]))
    right = [np.zeros(count)] * (parts + 1)
    for t in range(parts - 1, -1, -1):
        ahead = _log_add([right[t + 1], *(right[t + d + 1] + whole[:, t + d, d]
                                          for d in range(min(lengths, parts - t)))])
        right[t] = np.where(t < sizes, ahead, 0.0)
    total = np.stack(left, axis=1)[np.arange(count), sizes]
    out = np.zeros_like(scores)
    for t in range(parts):
        for d in range(min(lengths, t + 1)):
            weight = (left[t - d] + right[t + 1] - total)[:, None]
            out[:, t, d] = np.where((t < sizes)[:, None], np.exp(np.minimum(0, scores[:, t, d] + weight)), 0)
    return out


def fit(examples: list[tuple[str, list[Span]]]) -> np.ndarray:
    """Weights by feature and kind, from texts with their spans."""
    features, truth, sizes = [], [], []
    for text, spans in examples:
        for parts in runs(text, RUN_PARTS):
            if len(features) == TRAINING_RUNS:
                break
            gold = np.zeros((RUN_PARTS, SPAN_PARTS, len(KINDS)), np.float32)
            starts, ends = ({p[k]: n for n, p in enumerate(parts)} for k in (0, 1))
            for start, kind, end in spans:
                if start in starts and end in ends and ends[end] - starts[start] < SPAN_PARTS:
                    gold[ends[end], ends[end] - starts[start], kind] = 1
            features.append(candidates(text, parts))
            truth.append(gold)
            sizes.append(len(parts))
    if not features:
        return np.full((len(span_features("x", "", "")), len(KINDS)), -1.0)
    x, gold, length = np.stack(features), np.stack(truth), np.array(sizes)
    flat = x.reshape(-1, x.shape[-1])
    seen = np.einsum("nf,nk->fk", flat, gold.reshape(-1, len(KINDS)))
    weights = np.zeros_like(seen)
    weights[0] = -3.0
    drift, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        expected = _marginals((x @ weights).astype(float), length)
        slope = (seen - flat.T @ expected.reshape(-1, len(KINDS))) / len(x) - PENALTY * weights
        drift = 0.9 * drift + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights += RATE * drift / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return weights


def best_spans(text: str, parts: list[tuple[int, int]], weights: np.ndarray) -> list[Span]:
    """The likeliest division of a run into spans and other parts."""
    best, back, kinds = [0.0], [], []
    for t in range(len(parts)):
        at = t % RUN_PARTS
        if at == 0:
            scores = candidates(text, parts, t) @ weights
            values = scores.max(axis=2)
        options = [best[t], *(best[t - d] + values[at, d] for d in range(min(SPAN_PARTS, t + 1)))]
        choice = int(np.argmax(options))
        best.append(float(options[choice]))
        back.append(choice)
        kinds.append(int(scores[at, choice - 1].argmax()))
    found, t = [], len(parts) - 1
    while t >= 0:
        if back[t]:
            first = t - back[t] + 1
            found.append((parts[first][0], kinds[t], parts[t][1]))
        t -= max(1, back[t])
    return found[::-1]


def all_spans(text: str, exact: list[Span], weights: np.ndarray) -> list[Span]:
    """The exact spans, and those of the model that overlap none of them."""
    taken = sorted((start, end) for start, _, end in exact)
    added, at, reach = [], 0, 0
    if _HINT.search(text):
        for start, kind, end in (s for parts in runs(text) for s in best_spans(text, parts, weights)):
            while at < len(taken) and taken[at][0] < end:
                reach = max(reach, taken[at][1])
                at += 1
            if reach <= start:
                added.append((start, kind, end))
    return sorted(exact + added)


def _forms(kind: int, value: str) -> list[tuple[str, bool]]:
    """Other ways to write a value, and look-alikes that are no personal data."""
    digits = re.sub(r"[^0-9]", "", value)
    if kind == 3:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [(f"{a}-{b}-{c}", True), (f"({a}) {b}-{c}", True), (f"{a}.{b}.{c}", True),
                (f"20{digits[-2:]}-0{int(digits[-1]) % 9 + 1}-1{digits[-3]}", False), (f"{b}-{c}", False)]
    if kind == 2:
        return [(".".join(re.findall("[0-9]{1,4}", digits)), True), (f"${digits[:2]},{digits[2:5]}.{digits[5:7]}", False)]
    if kind == 1:
        return [(".".join(value.split(".")[:3]), False), (f"{digits[:2]}:{digits[-2:]}", False)]
    return [(value, True), (value.partition("@")[0] + digits + "1", False)]


def _rewritten(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The text with its personal data in other forms or replaced by look-alikes, and its spans."""
    out, moved, last = "", [], 0
    for start, kind, end in spans:
        if start < last:
            continue
        forms = _forms(kind, text[start:end])
        value, personal = forms[turn % len(forms)]
        out += text[last:start]
        if personal:
            moved.append((len(out), kind, len(out) + len(value)))
        out, last = out + value, end
    return out + text[last:], moved


def training_texts(docs: DataFrame) -> list[str]:
    """Neighbourhoods of digits and ``@`` signs in up to ``TRAINING_DOCS`` different texts.

    The texts are those of the smallest hashes. A bound on the hash, from the
    estimated number of texts, leaves about twice as many as needed before
    anything is taken from them, so what is sorted and sent to the driver
    doesn't grow with the collection.
    """
    hinted = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("h"), "text")
    count = hinted.agg(F.approx_count_distinct("h")).first()[0]
    bound = -2**63 + min(2**64 - 1, 2**64 * 2 * TRAINING_DOCS // max(1, count))
    near = F.regexp_extract_all("text", F.lit(r"(\S{0,40} ?\S{0,40}[0-9@]\S{0,80}(?: \S{0,40}){0,3})"), F.lit(1))
    rows = (hinted.where(F.col("h") <= bound).select("h", F.slice(near, 1, 20).alias("near"))
            .groupBy("h").agg(F.min("near").alias("near")).orderBy("h").limit(TRAINING_DOCS).collect())
    return [text for row in rows for text in row["near"]]


def train(docs: DataFrame) -> np.ndarray:
    """Weights learned from the exact patterns' finds, as they are and in other written forms."""
    plain = [(text, exact_spans(text)) for text in training_texts(docs)]
    return fit([x for turn, (text, spans) in enumerate(plain)
                for x in ((text, spans), *[_rewritten(text, spans, turn + k) for k in range(2 if spans else 0)])])


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone`` (spans of the exact
    patterns), ``base_sha256`` (of these spans, written ``kind:start:end`` and
    joined by commas) and ``spans`` (these and the model's, written alike).
    Positions count code points from 0; ends are exclusive. Null and empty
    texts have no spans. Repeated rows give repeated rows.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs))
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    types = [pa.int64()] * 5 + [pa.string()] * 2

    def write(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                exact = exact_spans(text)
                counts = [sum(kind == k for _, kind, _ in exact) for k in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(write(exact).encode()).hexdigest(),
                             write(all_spans(text, exact, weights.value))))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                "base_sha256 string, spans string"))

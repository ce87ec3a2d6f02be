"""Personal data: the exact patterns as plain regular expressions, and other written forms."""

from __future__ import annotations

import random
import re
import time

from termweight.llm.personal_data import KINDS, all_spans, exact_spans, fit, luhn, train, training_texts
from tests.llm.rows import documents, prose


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(n) <= 255 for n in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 12, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_exact_spans_match_plain_patterns():
    rng = random.Random(8)
    pieces = ["1", "25", "255", "300", "0007", ".", ".", "@", "a", "b-c", " ", "-", "+1", "(", ")", "é", "10.0.", "8.8", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(20_000)]
    assert all(exact_spans(text) == plain_spans(text) for text in texts)
    assert len({kind for text in texts for _, kind, _ in exact_spans(text)}) == len(KINDS)


def test_long_runs_of_digits_take_linear_time():
    weights = fit([])
    for text in ("7" * 1_000_000, "7." * 300_000, "7" * 500_000 + "." + "7" * 500_000):
        start = time.perf_counter()
        exact_spans(text)
        assert time.perf_counter() - start < 3
    assert all_spans("7" * 1_000_000, [], weights) == []


def made_up(rng):
    """Invented contact data that belongs to nobody."""
    number = [rng.randint(0, 255) for _ in range(4)]
    phone = f"{rng.randint(200, 999)}", f"{rng.randint(200, 999)}", f"{rng.randint(1000, 9999)}"
    return ".".join(map(str, number)), phone


def test_other_written_forms_are_found_and_look_alikes_left(spark):
    rng = random.Random(9)
    texts = []
    for k in range(400):
        address, (a, b, c) = made_up(rng)
        texts.append(f"{prose(k, 9)} {(address, f'+1 ({a}) {b}-{c}', f'x{k}@mail.example.com')[k % 3]} {prose(k + 1, 9)}")
    weights = train(documents(spark, texts))
    hits = 0
    for k in range(100):
        _, (a, b, c) = made_up(rng)
        value = (f"{a}-{b}-{c}", f"{a}.{b}.{c}")[k % 2]
        text = f"call {value} now"
        hits += all_spans(text, [], weights) == [(5, 3, 5 + len(value))]
        for other in (f"on 20{k % 30:02}-03-15 we", f"version {k}.2.3 of", f"costs ${k},345.67 today", f"at 10:{k % 60:02} or"):
            assert all_spans(other, [], weights) == []
    assert hits >= 90


def test_what_is_learned_from_is_bounded(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "concat('call ', if(id % 3 = 0, 7, id), ' now') text")
    assert len(training_texts(docs)) == 2000
    assert training_texts(docs) == training_texts(docs.repartition(3))

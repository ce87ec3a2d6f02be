"""Licence notices against a plain search for their phrases."""

from __future__ import annotations

import random
import re

from termweight.llm.licenses import BASE, NOTICES, WORD, scan_licenses
from tests.llm.rows import documents


def places(words, phrase):
    key = phrase.split()
    return [k for k in range(len(words)) if words[k:k + len(key)] == key]


def test_notices_match_a_plain_search(spark):
    rng = random.Random(6)
    phrases = [text for _, text, _ in BASE + NOTICES] + [key for _, _, key in BASE + NOTICES]
    loose = sorted({w for text in phrases for w in text.split()}) + ["é", "other"]
    texts = [" ".join(rng.choice(phrases).title() if rng.random() < 0.3 else rng.choice(loose)
                      for _ in range(rng.randint(0, 25))) for _ in range(300)]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(WORD, text.lower())
        base = [(at, label) for label, _, key in BASE for at in places(words, key)]
        starts = [at for at, _ in base]
        more = {label for label, _, key in NOTICES if places(words, key)}
        assert tuple(rows[k])[1:7] == (
            len(words), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in base})), ",".join(sorted({x for _, x in base} | more)))
        assert (rows[k].score > 0) == bool(rows[k].labels) and rows[k].score <= 1


def test_bare_mentions_are_no_notices(spark):
    texts = ["we compared the mozilla public license with others",
             "subject to the terms of the Mozilla Public License, v. 2.0", "the gnu lesser general public license is long"]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["", "mpl", "gpl"]

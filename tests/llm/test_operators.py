"""Operators against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweight.llm import jobs, line_dedup
from termweight.llm.components import connected_components
from termweight.llm.decontamination import PassageIndex, benchmark_passages
from termweight.llm.hashing import PIECE, word_hashes
from termweight.llm.language import document_languages, ngram_model
from termweight.llm.licenses import scan_licenses
from termweight.llm.line_dedup import remove_repeated_passages
from termweight.llm.mixing import mixed_documents, plan_mix, word_count
from termweight.llm.personal_data import all_spans, exact_spans, fit
from termweight.llm.shingle_join import near_copies
from termweight.llm.url_rules import judge_addresses
from tests.conftest import data_root
from tests.llm.rows import documents, prose


def test_word_hashes_ignore_case_spacing_and_cuts():
    text = prose(1, 400_000).encode()
    assert len(text) > PIECE
    hashes = word_hashes(text)
    assert len(hashes) == 400_000 and len(np.unique(hashes)) == len(set(text.split()))
    assert (word_hashes(b"  " + text.upper().replace(b" ", b"\n\t")) == hashes).all()
    assert len(word_hashes(None)) == len(word_hashes(b" \n")) == 0


def test_quick_word_hashes_tell_the_same_words_apart():
    text = f"{prose(1, 300_000)}\n\tX {'y' * 3 * PIECE} x".encode()
    quick, slow = line_dedup._word_hashes(text), word_hashes(text)
    assert len(quick) == len(slow) == 300_003 and quick[-1] == quick[-3]
    assert len(np.unique(quick)) == len(np.unique(slow)) == len(np.unique(np.stack([quick, slow]), axis=1).T)
    assert len(line_dedup._word_hashes(None)) == len(line_dedup._word_hashes(b" \n")) == 0


def test_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (260, 2))] + [(k, k + 1) for k in range(400, 440)]
    parent = {x: x for p in pairs for x in p}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"))
    alone = {a for a, b in pairs if a == b} - {x for a, b in pairs if a != b for x in (a, b)}
    assert {tuple(r) for r in found.collect()} == {(x, root(x)) for x in parent if x not in alone}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_copies_match_brute_force(spark, words, percent):
    base = [prose(k, 80).split() for k in range(6)]
    texts = []
    for n, text in enumerate(base):
        for edits in range(6):
            copy = list(text)
            for e in range(2 * edits):
                copy[(7 * e * n + 11 * e) % len(copy)] = f"edit{n}{e}"
            texts.append(" ".join(copy[edits % 3:]))
    texts += ["a b", "A  b", "", " "]
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_copies(documents(spark, texts), words, percent).collect()
    assert {tuple(r) for r in found} == {(k, len(s), label[k]) for k, s in enumerate(sets)}
    assert 8 < len(set(label)) < len(texts)


def test_benchmark_passages_with_edits(spark):
    items = [prose(100 + k, 40) for k in range(5)]
    edited = items[2].split()
    edited[10] = "other"
    texts = [prose(1), prose(2) + " " + items[0].upper() + "! " + prose(3),
             prose(4) + " " + " ".join(edited), "\n".join(items[4].split()[:22]), prose(5, 3000)]
    found = benchmark_passages(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 2), (3, 4)}


def test_benchmark_excerpts_from_the_middle_of_an_item():
    item = prose(120, 60)
    index = PassageIndex.build([item.encode()])
    starts = [k + 1 for k, c in enumerate(item[:-81]) if c == " "]
    assert len(starts) > 30
    for start in starts:
        excerpt = item[start:item.find(" ", start + 80) if " " in item[start + 80:] else None]
        assert index.passages(f"{prose(121)} {excerpt} {prose(122)}".encode()), start


def test_line_dedup_removes_later_passages_only(spark):
    a, b, c, d, e = (prose(k, 6) for k in range(5))
    texts = ["\n".join([a, b, c, d]), "\n".join([e, a, "", b, c + " ", d, e]), "\n".join([a, b]), "\n".join([a, b, c])]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[k].text for k in range(4)] == [texts[0], f"{e}\n{e}", texts[2], ""]
    assert [rows[k].n_removed for k in range(4)] == [0, 5, 0, 3]


def test_line_dedup_removes_passages_within_lines(spark):
    passage, late = prose(10, 55), prose(11, 70)
    one, two = f"{prose(12, 9)}  {passage} {prose(13, 9)}", f"{prose(14, 9)} {passage}  {prose(15, 9)}"
    broken = late.replace(" ", "\n\n", 40).replace("\n\n", " ", 30)
    texts = [one, two, f"{prose(16, 70)} {late}", f"{prose(17, 5)} {broken} end\nlast", passage, " ".join(passage.split()[:49])]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[k].text for k in range(6)] == [
        one, f"{prose(14, 9)}  {prose(15, 9)}", texts[2], f"{prose(17, 5)}\nend\nlast", "", texts[5]]
    assert [rows[k].n_removed for k in range(6)] == [0, 0, 0, 19, 1, 0]


def test_first_occurrences_stay_whole(spark):
    line, phrase = prose(20, 6), prose(21, 20)
    texts = ["\n".join([line] * 9), " ".join([phrase] * 6), f"{prose(22, 9)} {' '.join([phrase] * 3)} {prose(23, 9)}"]
    found = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: "\n".join([line] * 3), 1: " ".join((phrase.split() * 6)[:50]), 2: f"{prose(22, 9)} {prose(23, 9)}"}


def test_repeated_words_match_brute_force(spark):
    """Texts put together from a few phrases, so that runs repeat within texts and between them."""
    rng = np.random.default_rng(5)
    parts = [prose(k, int(n)) for k, n in enumerate(rng.integers(3, 45, 14))] + ["the the the"]
    texts = [" ".join(parts[k] for k in rng.choice(len(parts), rng.integers(2, 12))) for _ in range(60)]
    first: dict[tuple, tuple] = {}
    expected = []
    for doc, text in enumerate(texts):
        words = text.split()
        gone = set()
        for start in range(len(words) - 49):
            place = first.setdefault(tuple(words[start:start + 50]), (doc, start))
            if place != (doc, start):
                begin = max(start, place[1] + 50) if place[0] == doc else start
                gone |= set(range(begin, start + 50))
        expected.append(" ".join(w for k, w in enumerate(words) if k not in gone))
    found = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [found[k].strip() for k in range(60)] == expected


def test_mix_meets_budgets_and_agrees_on_reruns(spark):
    rows = [(k, prose(k, 5 + k % 40), "en", "abc"[min(k % 7, 2)], 1) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    plan = plan_mix(docs, word_count(F.col("text"))).cache()
    sizes, taken, target = {}, {}, {}
    for r in plan.collect():
        assert r.size == len(r.text.split()) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    left, free, expected = 1.5 * sum(sizes.values()), dict(zip("abc", (5, 2, 1))), {}
    while free:
        level = left / sum(free.values())
        over = [s for s, w in free.items() if level * w > 2 * sizes[s]]
        expected |= {s: 2 * sizes[s] for s in over} if over else {s: level * w for s, w in free.items()}
        left -= sum(2 * sizes[s] for s in over)
        free = {s: w for s, w in free.items() if over and s not in over}
    assert target == pytest.approx(expected)
    assert taken == {s: round(t) for s, t in expected.items()}
    again = plan_mix(docs.repartition(5), word_count(F.col("text")))
    assert sorted(again.select("doc_id", "taken").collect()) == sorted(plan.select("doc_id", "taken").collect())
    copies = mixed_documents(plan).groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n"))
    assert {r.source: r.n for r in copies.collect()} == taken


def test_licence_notices(spark):
    texts = ["x MIT License. mit-license", "Apache License, Version 2.0.", "GNU General Public License, version 3.",
             "submit license; the mit of license", None, "Licensed under CC BY-NC 4.0."]
    found = [tuple(r)[1:7] for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [(5, 2, 1, 3, "mit", "mit"), (5, 1, 0, 0, "apache", "apache,apache-2.0"),
                     (6, 1, 1, 1, "gpl", "gpl,gpl-3"), (6, 0, None, None, "", ""), (0, 0, None, None, "", ""),
                     (7, 0, None, None, "", "cc-by-nc")]


def test_exact_personal_data():
    # All made up: addresses and numbers that belong to nobody.
    text = "é a.b@c.example.com, 10.0.0.256 or 10.0.0.25; 4111 1111 1111 1111; +1 (919) 555-4584 @x.y z@w"
    assert [(k, text[a:b]) for a, k, b in exact_spans(text)] == [
        (0, "a.b@c.example.com"), (1, "10.0.0.25"), (2, "4111 1111 1111 1111"), (3, "+1 (919) 555-4584")]
    assert exact_spans("a" * 100_000 + "@" * 1000) == []


def test_personal_data_in_long_lists():
    # Made-up numbers that belong to nobody.
    def listed(numbers):
        text = " ".join(numbers)
        return text, [(m.start(), 3, m.end()) for m in re.finditer(r"\S+", text)]

    weights = fit([listed([f"{200 + k}-555-{1000 + 37 * k}"] * (1 + k % 3)) for k in range(60)])
    text, spans = listed([f"919-555-{4000 + k}" for k in range(100)])
    assert all_spans(text, [], weights) == spans


def test_rare_languages_are_known(spark):
    rows = [(k, prose(k, 5), "is" if k in (700, 1400) else "en") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert ngram_model(docs, "lang", rows=20)[0] == ["en", "is"]


def test_languages_of_unlabelled_documents(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 != 0, F.col("lang")))
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = document_languages(hidden).collect()
    assert np.mean([r.language == truth[r.doc_id] for r in found if r.doc_id % 3 == 0]) > 0.95


def test_quality_on_held_out_labels(spark):
    tables = os.path.join(data_root(), "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    held = [r for r in jobs.document_quality(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert len(held) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.9


def test_edited_text_uses_the_next_document(spark):
    texts = [prose(k, 20 + 7 * k) for k in range(9)] + ["é", "", prose(2, 34)]
    rows = {r.doc_id: r for r in jobs.fingerprints.edited_likeness(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        after, half = texts[k - 1], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(text)
    assert rows[2].fingerprint == rows[11].fingerprint != rows[3].fingerprint


def test_address_decisions_follow_aliases(spark):
    rules = spark.createDataFrame([("block", "bad.example", "/"), ("allow", "bad.example", "/ok"), ("allow", "good.example", "/")],
                                  "verdict string, host string, path string")
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://m.bad.example/x?q=1", ""), (2, "https://bad.example/ok/1", ""),
            (3, "http://alias.example/a", link("http://bad.example/x")), (4, "http://alias.example/a/#top", ""),
            (5, "http://other.example/", '<meta http-equiv="refresh" content="0; url=http://alias.example/a">'),
            (6, "http://free.example/", ""), (7, "http://both.example/", link("http://good.example/") + link("http://bad.example/y"))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_addresses(pages, rules).collect()}
    assert found == {1: ("bad.example/", "block"), 2: ("bad.example/ok", "allow"), 3: (None, "block"), 4: (None, "block"),
                     5: (None, "block"), 6: (None, "allow"), 7: (None, "allow")}


def test_pipeline_keeps_clean_documents(spark, small_tables):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, small_tables)
    assert 0 < mixed.select("doc_id").distinct().count() <= docs.count()
    assert set(docs.columns) < set(mixed.columns)
    assert re.fullmatch(r"\S.*", mixed.orderBy("doc_id").first().text.strip(), re.S)

"""Every operator takes nulls, empty and long texts, repeated rows and empty tables."""

from __future__ import annotations

import pytest

from termweight.llm.decontamination import benchmark_passages, remove_contaminated
from termweight.llm.fingerprints import edited_likeness
from termweight.llm.language import document_languages
from termweight.llm.licenses import scan_licenses
from termweight.llm.line_dedup import remove_repeated_passages
from termweight.llm.mixing import mixed_documents, plan_mix, word_count
from termweight.llm.personal_data import personal_data
from termweight.llm.quality import score_quality
from termweight.llm.shingle_join import near_copies
from termweight.llm.url_rules import judge_addresses
from tests.llm.rows import odd_documents, prose

BENCHMARK = "item_id bigint, text string"


def quality_of(docs):
    labels = docs.sparkSession.createDataFrame([(4, 1, 0), (5, 0, None), (None, 1, 1)],
                                               "doc_id bigint, quality int, toxic int")
    return score_quality(docs, labels)


def mix_of(docs):
    return plan_mix(docs, word_count(docs["text"]))


ONE_ROW_EACH = {
    "fingerprints": edited_likeness, "languages": document_languages, "licences": scan_licenses,
    "line dedup": remove_repeated_passages, "mixing": mix_of, "near copies": near_copies,
    "personal data": personal_data, "quality": quality_of,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_odd_rows_and_empty_table(spark, name):
    docs = odd_documents(spark)
    found = ONE_ROW_EACH[name](docs)
    assert len(found.collect()) == docs.count()
    assert ONE_ROW_EACH[name](docs.limit(0)).collect() == []


def test_decontamination_of_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, prose(7)), (1, prose(7)), (2, None), (3, ""), (None, prose(5))], BENCHMARK)
    # The long text of document 4 holds both items.
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, items).collect()} == {
        (None, 1), (5, None), (4, 1), (4, None)}
    left = remove_contaminated(docs, items)
    assert left.columns == docs.columns and left.where("doc_id is null or doc_id = 4").count() == 0
    assert remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert remove_contaminated(docs.limit(0), items).count() == 0


def test_addresses_of_odd_rows(spark):
    rules = spark.createDataFrame([("block", "com", "/")], "verdict string, host string, path string")
    rows = [(1, None, None), (2, "", "<html>"), (3, "no address", None), (4, "http://A.com/x", None), (4, "http://A.com/x", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = sorted((r.page_id, r.host, r.verdict) for r in judge_addresses(pages, rules).collect())
    assert found == [(1, "", "allow"), (2, "", "allow"), (3, "", "allow"), (4, "a.com", "block"), (4, "a.com", "block")]
    assert judge_addresses(pages.limit(0), rules).count() == 0


def test_mix_of_odd_rows_has_whole_texts(spark):
    mixed = mixed_documents(mix_of(odd_documents(spark)))
    assert mixed.where("text is null or trim(text) = ''").count() == 0

"""Hash trees against a plain version on one machine."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from termweight.llm.merkle import fold, record_digest, with_proofs
from tests.llm.rows import odd_documents


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def top(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k:k + arity])) for k in range(0, len(nodes), arity)]
    return nodes[0]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_roots_and_proofs(spark, arity):
    sizes = {None: 1, "": 2, "a": 28, "B": 9, "é": 3, "b": 1}
    rows = [(k, source, digest(f"{source}{k}")) for source, n in sizes.items() for k in range(n)]
    found = with_proofs(spark.createDataFrame(rows[::-1], "doc_id int, source string, leaf string"), arity=arity)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    roots = {s: top([r[2] for r in rows if r[1] == s], arity) for s in sizes}
    root = top([roots[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))], arity)
    assert len(found) == len(rows)
    assert {(r.source, r.subroot, r.root, r.folded) for r in found} == {(s, roots[s], root, root) for s in sizes}


def test_digest_tells_fields_apart(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a int, b string, c string, d string")
    assert row.select(record_digest(*[F.col(c) for c in "abcd"])).first()[0] == digest("2:122:é-0:")


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("leaf", record_digest(F.col("doc_id"), F.col("text")))
    docs = docs.withColumn("proof", F.lit("replaced")).withColumn("tree", F.lit("kept"))
    found = with_proofs(docs)
    assert found.where("tree = 'kept' and size = 'kept'").count() == docs.count()
    assert found.where(fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    changed = F.sha2(F.lit("changed text"), 256)
    assert found.where(fold(changed, F.col("proof")) == F.col("root")).count() == 0
    assert found.select("root").distinct().count() == 1
    assert with_proofs(docs.repartition(5)).first().root == found.first().root
    assert with_proofs(docs.limit(0)).collect() == []
    assert with_proofs(docs.limit(1)).select("root", "leaf").where("root = leaf").count() == 1

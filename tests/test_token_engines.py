"""The Spark token rule and the DuckDB restatement agree on random text."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from termweight.functions.text import token_array
from termweight.plans.reference_sql import TOKEN_RE

# Made-up text drawn from letters, digits, accents, combining marks, CJK,
# Greek, Cyrillic, punctuation and white space.
ALPHABET = list("abcXYZ019_ -'.,#=\t") + ["é", "Ü", "ñ", "́", "̈", "数", "据",
                                         "α", "Ω", "ж", "Д", "ß", " "]


def _texts(n: int, seed: int = 5) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 40))) for _ in range(n)]


def test_spark_and_duckdb_tokens_agree(spark):
    texts = _texts(400)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.toks) for r in rows.select("i", token_array("t").alias("toks")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE x (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(texts)))
    want = dict(con.execute(
        f"SELECT i, list_filter(regexp_extract_all(lower(t), '{TOKEN_RE}'), "
        f"lambda x: regexp_matches(x, '[a-z]')) FROM x").fetchall())
    assert got == {i: list(v) for i, v in want.items()}
    assert rows.where(F.size(token_array("t")) > 0).count() > 0

"""The token rule, applied through Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweight.functions.text import query_tokens, token_array

CASES = [
    ("Spark is Yellow, spark!", ["spark", "is", "yellow", "spark"]),
    ("don't re-use e-mail", ["don", "t", "re", "use", "e", "mail"]),
    ("2018 b2b 3.14 x_1 ___", ["b2b", "x_1"]),
    ('<a href="x.html">Hi</a>', ["a", "href", "x", "html", "hi", "a"]),
    ("Café über niño", ["café", "über", "niño"]),
    ("café x", ["café", "x"]),
    ("数据 é ß", []),
    ("a#####b c=d", ["a", "b", "c", "d"]),
    ("Vexa is Red, vexa!", ["vexa", "is", "red", "vexa"]),
    ("́abc", ["abc"]),
    ("", []),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_token_cases(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(token_array("t").alias("x")).first()
    assert row["x"] == expected


def test_null_text_has_no_tokens(spark):
    row = spark.createDataFrame([(None,)], "t string").select(
        F.coalesce(F.size(token_array("t")), F.lit(-1)).alias("n")).first()
    assert row["n"] in (-1, 0)


def test_query_tokens_are_a_set(spark):
    assert query_tokens(spark, "HEN, red red!") == ["hen", "red"]
    assert query_tokens(spark, "  ") == []
    assert query_tokens(spark, None) == []
    assert query_tokens(spark, "2018 fo") == ["fo"]

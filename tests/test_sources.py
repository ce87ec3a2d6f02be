"""Sources: text folders, stored weight lines and the corpus tables."""

from __future__ import annotations

import math
import os
from termweight.sources.corpus import read_text_folder, text_folder_files
from termweight.sources.stored import quarantine, read_weights


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_text_folder_edge_cases(spark, scratch):
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)
    _write(os.path.join(folder, "My Doc+1.txt"), b"x\r\ny\rz")
    _write(os.path.join(folder, "é=1.txt".encode().decode()), "x".encode())
    _write(os.path.join(folder, "empty.txt"), b"")
    _write(os.path.join(folder, "_skip"), b"x")
    _write(os.path.join(folder, ".h"), b"x")
    rows = read_text_folder(spark, folder).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r.text)
    assert sorted(by_doc["My Doc+1.txt"]) == ["x", "y", "z"]
    assert by_doc["é=1.txt"] == ["x"]
    assert "empty.txt" not in by_doc
    assert not any(d.startswith(("_", ".")) for d in by_doc)
    listing = text_folder_files(spark, folder).select("doc_id").distinct().count()
    assert listing == 3


def _builds(spark):
    return spark.createDataFrame(
        [(1, "/idx/b1/tfidf", "tfidf", 3, None), (2, "/idx/b2", "count", None, None)],
        "build_id long, dir string, kind string, n_docs long, built_at timestamp")


# Stored lines made up for the test, including malformed ones.
LINES = [
    ("/idx/b1/tfidf/part-r-00000", 1, "fox#####a.txt\t1.5"),
    ("/idx/b1/tfidf/part-r-00000", 2, "  Fox#####A.TXT\t1.0E-4  "),
    ("/idx/b1/tfidf/part-r-00000", 3, ""),
    ("/idx/b1/tfidf/part-r-00000", 4, "fox\t1.5"),
    ("/idx/b1/tfidf/part-r-00000", 5, "fox#####a.txt"),
    ("/idx/b1/tfidf/part-r-00000", 6, "#####a.txt\t1.5"),
    ("/idx/b1/tfidf/part-r-00000", 7, "fox#####my doc.txt\t1.5"),
    ("/idx/b1/tfidf/part-r-00000", 8, "fox#####a.txt\tabc"),
    ("/idx/b1/tfidf/part-r-00000", 9, "fox#####a.txt\tNaN"),
    ("/idx/b1/tfidf/part-r-00000", 10, "fox#####a.txt\tInfinity"),
    ("/idx/b1/tfidf/part-r-00000", 11, "fox#####a.txt\t1,5"),
    ("/idx/b1/tfidf/part-r-00000", 12, "fox#####x#####y\tz.txt\t2\r"),
    ("/idx/b1/tfidf/_temporary/0/part-r-00000", 1, "fox#####a.txt\t9"),
    ("/idx/b1/tfidf/.part-r-00000.crc", 1, "crc"),
    ("/elsewhere/part-r-00000", 1, "fox#####a.txt\t1"),
    ("/idx/b2/part-r-00000", 1, "fox#####A.txt\t3"),
]


def test_read_weights_and_quarantine(spark):
    lines = spark.createDataFrame(LINES, "path string, line_no long, line string")
    builds = _builds(spark)
    kept = {(r.path, r.line_no): (r.term, r.doc_id, r.value, r.build_id, r.kind)
            for r in read_weights(lines, builds).collect()}
    p = "/idx/b1/tfidf/part-r-00000"
    assert kept[(p, 1)] == ("fox", "a.txt", 1.5, 1, "tfidf")
    assert kept[(p, 2)][:2] == ("fox", "a.txt") and math.isclose(kept[(p, 2)][2], 1e-4)
    assert kept[(p, 7)][:3] == ("fox", "my doc.txt", 1.5)
    assert kept[(p, 12)][:3] == ("fox", "x#####y\tz.txt", 2.0)
    assert kept[("/idx/b2/part-r-00000", 1)] == ("fox", "a.txt", 3.0, 2, "count")
    reasons = {(r.path, r.line_no): r.reason for r in quarantine(lines, builds).collect()}
    assert reasons == {
        (p, 3): "blank", (p, 4): "no_delimiter", (p, 5): "no_value", (p, 6): "empty_term",
        (p, 8): "bad_number", (p, 9): "bad_number", (p, 10): "bad_number",
        (p, 11): "bad_number",
        ("/idx/b1/tfidf/_temporary/0/part-r-00000", 1): "hidden",
        ("/idx/b1/tfidf/.part-r-00000.crc", 1): "hidden",
        ("/elsewhere/part-r-00000", 1): "orphan",
    }
    assert len(kept) + len(reasons) == len(LINES)

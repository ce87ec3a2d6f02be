"""What the storing jobs leave behind: ordered text lines, resumable tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from termweight.plans import corpus_jobs

from .compare import diff


def _lines(folder: str) -> list[str]:
    out = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_count_lines_are_in_key_order(spark, small_tables, scratch):
    out = os.path.join(scratch, "counts")
    table = corpus_jobs.doc_word_count_job(spark, small_tables, output_dir=out,
                                           table_dir=os.path.join(scratch, "table"))
    lines = _lines(out)
    assert len(lines) == table.count()
    keys = []
    for line in lines:
        term, rest = line.split("#####", 1)
        doc, n = rest.rsplit("\t", 1)
        assert int(n) >= 1
        keys.append((term.encode(), doc.encode()))
    assert keys == sorted(keys)


def test_index_build_resumes_from_stored_tf(spark, small_tables, scratch):
    out = os.path.join(scratch, "build")
    first = [tuple(r) for r in corpus_jobs.tfidf_index_job(spark, small_tables, output_dir=out)
             .collect()]
    assert os.path.isdir(os.path.join(out, "tf")) and os.path.isdir(os.path.join(out, "index"))
    # A tables folder without the corpus lines: resuming must not need them.
    listing_only = os.path.join(scratch, "listing_only")
    os.makedirs(listing_only)
    pq.write_table(pq.read_table(os.path.join(small_tables, "corpus_files.parquet")),
                   os.path.join(listing_only, "corpus_files.parquet"))
    again = [tuple(r) for r in corpus_jobs.tfidf_index_job(
        spark, listing_only, output_dir=out, resume=True).collect()]
    assert not diff(again, first)


def test_resumed_build_writes_missing_tf_lines(spark, small_tables, scratch):
    """A build that stopped between the TF table and its text lines resumes to complete outputs."""
    whole, cut = f"{scratch}/whole", f"{scratch}/cut"
    corpus_jobs.tfidf_index_job(spark, small_tables, output_dir=whole)
    spark.read.parquet(f"{whole}/tf_table").write.parquet(f"{cut}/tf_table")
    corpus_jobs.tfidf_index_job(spark, small_tables, output_dir=cut, resume=True)
    assert (sorted(r.value for r in spark.read.text(f"{cut}/tf").collect())
            == sorted(r.value for r in spark.read.text(f"{whole}/tf").collect()))


def test_index_build_resumes_by_itself_for_the_same_corpus_only(spark, small_tables, odd_tables, scratch):
    def tf_files():
        return sorted(f for f in os.listdir(f"{scratch}/build/tf_table") if f.endswith(".parquet"))

    def build(tables, **where):
        return [tuple(r) for r in corpus_jobs.tfidf_index_job(spark, tables, **where).collect()]

    out = {"output_dir": f"{scratch}/build"}
    first, written = build(small_tables, **out), tf_files()
    assert not diff(build(small_tables, **out), first) and tf_files() == written
    other = build(odd_tables, **out)
    assert tf_files() != written and not diff(other, build(odd_tables, resume=False))
    assert not diff(build(small_tables), first) and not diff(build(small_tables), first)


def test_results_of_earlier_runs_stay_readable(spark, small_tables, odd_tables):
    first = corpus_jobs.doc_word_count_job(spark, small_tables)
    count = first.count()
    corpus_jobs.doc_word_count_job(spark, odd_tables)
    assert first.count() == count


def test_more_like_this_builds_the_index_once(spark, scratch):
    """The result reads the stored index, so no later step goes back to the corpus lines."""
    texts = {"/c/a.txt": "red fox den", "/c/b.txt": "red fox hen", "/c/c.txt": "blue sea"}
    spark.createDataFrame([(k, path) for k, path in enumerate(texts)], "file_id long, path string") \
        .write.parquet(f"{scratch}/corpus_files.parquet")
    spark.createDataFrame([(path, 1, text) for path, text in texts.items()], "path string, line_no long, line string") \
        .write.parquet(f"{scratch}/corpus_lines.parquet")
    found = corpus_jobs.more_like_this(spark, scratch)
    assert [(r.rank, r.doc_id) for r in found.collect()] == [(1, "b.txt")]
    assert not [f for f in found.inputFiles() if "corpus_lines" in f]

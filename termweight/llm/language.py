"""Language identification that weighs the text against what surrounds it.

For each language, four kinds of evidence are multiplied (Bayes' rule):
the text's character n-grams, the language it is declared to have, the suffix
of its address, and how its host's other documents read. How far a declaration
or a suffix can be trusted is counted from the collection itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweight.llm.decontamination import letters
from termweight.llm.hashing import batch_texts
from termweight.llm.prefix_sums import attach
from termweight.session import cut_lineage

GRAM_BITS = 16
# Labelled documents of each language the n-gram model is fitted on, about.
TRAINING_ROWS = 4000
# Weight of what a wider group of documents says, in documents.
PRIOR_DOCS = 10.0
ACCEPT = 0.5
# Letters looked at together; more would only take memory.
PIECE = 1 << 16

DECLARED = r'(?i)<html[^>]*\slang\s*=\s*["\']?([a-z]{2,3})'


def grams(text: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of the text's four-byte letter sequences, in pieces."""
    codes = letters(text)
    for start in range(0, max(0, len(codes) - 3), PIECE):
        part = codes[start:start + PIECE + 3].astype(np.uint32)
        four = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        yield (four * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def ngram_model(docs: DataFrame, label: str, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each n-gram bucket in them.

    Fitted on about ``rows`` labelled documents of each language, picked by a
    hash of their id, or all where there are fewer. So every label is a language.
    Each bucket is smoothed by its share in all languages together.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    labelled = labelled.select("doc_id", F.col(label).alias("label"), "text")
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    chosen = labelled.join(F.broadcast(sizes), "label").where(F.pmod(F.xxhash64("doc_id"), "size") < rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column("label").to_pylist(), batch_texts(batch)):
                table = tables.setdefault(name, np.zeros(1 << GRAM_BITS, np.int64))
                for found in grams(text):
                    table += np.bincount(found, minlength=len(table))
        for name, table in tables.items():
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([name], pa.string()), "counts": pa.array([table.tobytes()], pa.binary())})

    totals: dict[str, np.ndarray] = {}
    for row in (chosen.select("label", "text").repartition(8)
                .mapInArrow(count, "label string, counts binary").toLocalIterator()):
        totals[row["label"]] = totals.get(row["label"], 0) + np.frombuffer(row["counts"], np.int64)
    names = sorted(totals)
    if not names:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    counts = np.stack([totals[n] for n in names], axis=1).astype(float)
    common = (counts.sum(axis=1, keepdims=True) + 0.5) / (counts.sum() + 0.5 * len(counts))
    smooth = 1000.0
    return names, np.log((counts + smooth * common) / (counts.sum(axis=0) + smooth)).astype(np.float32)


def text_likelihoods(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``text`` replaced by ``read``: the share of each language.

    Neighbouring n-grams overlap, so their log-probabilities count a quarter
    each. A text too short for an n-gram gives even shares, one without letters or
    digits gives null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            reads = []
            for text in batch_texts(batch):
                parts = [table.take(g, axis=0).sum(axis=0, dtype=np.float64) for g in grams(text)]
                if not table.shape[1] or not letters(text).any():
                    reads.append(None)
                    continue
                logs = np.sum(parts, axis=0) / 4 if parts else np.zeros(table.shape[1])
                odds = np.exp(logs - logs.max())
                reads.append(odds / odds.sum())
            kept = [batch.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(reads, pa.list_(pa.float64()))],
                                             names=[*(f.name for f in others), "read"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "read array<double>"])
    return docs.mapInArrow(run, schema)


def _by_value(reads: DataFrame, names: list[str], column: str) -> DataFrame:
    """For each value of a column, how many documents read as each language."""
    sums = [F.sum(F.get("read", F.lit(k))) for k in range(len(names))]
    return cut_lineage(reads.where("read is not null").groupBy(F.col(column).alias(f"_{column}"))
                       .agg(F.array(*sums).alias(f"n_{column}")))


def identify_languages(docs: DataFrame, names: list[str], model: np.ndarray, declared: Column,
                       host: Column, suffix: Column, domain: Column) -> DataFrame:
    """The language of each document: ``doc_id, language, confidence, text_language, accepted``.

    ``declared``, ``suffix``, ``host`` and ``domain`` (the wider group a host is
    part of) may be null, which is a value like any other. Host priors are
    smoothed by those of the domain, and these by the whole collection.

    A document is accepted when it has letters or digits and its best language
    has a probability of at least 0.5. Null, empty and letterless texts have
    no language, and no text has one where no language could be learned.
    Repeated rows give repeated rows.
    """
    if not names:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"),
                           F.lit(False).alias("accepted"))
    reads = cut_lineage(text_likelihoods(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), declared.alias("declared"),
        suffix.alias("suffix"), host.alias("host"), domain.alias("domain")), model))
    found = reads
    for column in ("declared", "suffix", "host", "domain"):
        found = attach(found, _by_value(reads, names, column), F.col(column).eqNullSafe(F.col(f"_{column}")))
    totals = reads.agg(*[F.coalesce(F.sum(F.get("read", F.lit(k))), F.lit(0.0)).alias(str(k))
                         for k in range(len(names))]).first()
    everything = sum(totals) or 1.0

    def size(column: str) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda a, b: a + b)

    scores = []
    for k, total in enumerate(totals):
        at = F.lit(k)
        overall = (total + 0.1) / (everything + 0.1 * len(names))
        domain_prior = ((F.get("n_domain", at) + PRIOR_DOCS * overall) / (size("n_domain") + PRIOR_DOCS))
        host_prior = ((F.get("n_host", at) + PRIOR_DOCS * domain_prior) / (size("n_host") + PRIOR_DOCS))
        # How much more often the value stands on documents of this language than on any.
        told = [(F.get(f"n_{c}", at) + PRIOR_DOCS * overall)
                / ((size(f"n_{c}") + PRIOR_DOCS) * overall) for c in ("declared", "suffix")]
        scores.append(F.get("read", at) * host_prior * told[0] * told[1])
    labels = F.array(*[F.lit(n) for n in names])
    best = F.array_max("_scores")
    share = best / F.aggregate("_scores", F.lit(0.0), lambda a, b: a + b)
    return (found.withColumn("_scores", F.array(*scores))
            .select("doc_id",
                    F.get(labels, F.array_position("_scores", best).cast("int") - 1).cast("string").alias("language"),
                    F.coalesce(share, F.lit(0.0)).alias("confidence"),
                    F.get(labels, F.array_position("read", F.array_max("read")).cast("int") - 1)
                    .cast("string").alias("text_language"),
                    F.coalesce(share >= ACCEPT, F.lit(False)).alias("accepted")))


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of ``docs(doc_id, text, lang, source)``; a source is a host."""
    names, model = ngram_model(docs, "lang")
    none = F.lit(None).cast("string")
    return identify_languages(docs, names, model, F.col("lang"), F.col("source"), none, none)


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Languages of ``pages(page_id, url, html)``, read by a model fitted on ``docs``.

    Markup, scripts and styles are no text. ``doc_id`` is the page's id.
    """
    names, model = ngram_model(docs, "lang")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    found = F.lower(F.regexp_extract("html", DECLARED, 1))
    return identify_languages(
        pages.withColumn("doc_id", F.col("page_id")).withColumn("text", text), names, model,
        F.nullif(found, F.lit("")), host, F.substring_index(host, ".", -1), F.substring_index(host, ".", -2))

"""Finding licence notices by their rarest words.

A notice holds a key phrase that must be there word for word. To find it, only
the places of its rarest words (by document frequency in the collection) are
looked up. Each word's position in the phrase says where the phrase would
start; only starts on which all the rare words agree are compared word for
word. A file without one of these words can't hold the phrase, so they are the
rarest of every file that does.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a key phrase whose places must agree before the phrase is compared.
RARE_WORDS = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label, notice, key phrase. The first three are the base phrases.
BASE = [
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
]
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2", "gnu general public license version 2", "general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "general public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license",
     "terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "subject to the terms of the mozilla public license", "terms of the mozilla public license"),
]


def _phrase_start(notice: list[str], key: list[str]) -> int:
    return next(k for k in range(len(notice)) if notice[k:k + len(key)] == key)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices in each document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``. ``n_base`` counts the places of the base phrases, and
    ``first_word`` and ``last_word`` are the first and last of them, in words
    from 0 (else null). ``labels`` also has those of longer notices, whose key
    phrases say more than a licence's name. ``score``
    is the greatest share of a notice that stands around its key phrase, its
    words weighted by rarity; 0 without a notice.

    Null and empty texts have no words and no labels; their label strings are
    empty. Each row is judged by itself, so repeated rows repeat.
    """
    notices = [(label, text.split(), key.split()) for label, text, key in BASE + NOTICES]
    vocabulary = sorted({w for _, text, _ in notices for w in text})
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    read = docs.select("doc_id", words.alias("words"))
    # One row for each word of the notices above.
    found = (read.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("df")).collect())
    df = {r["word"]: r["df"] for r in found}
    total = max([1, *df.values()])
    rarity = {w: 1 + math.log((total + 1) / (df.get(w, 0) + 1)) for w in vocabulary}

    anchors = [sorted(range(len(key)), key=lambda k: -rarity[key[k]])[:RARE_WORDS] for _, _, key in notices]
    rare = sorted({key[k] for (_, _, key), chosen in zip(notices, anchors) for k in chosen})
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(i.alias("at"), w.alias("w")))),
                      lambda x: x.isNotNull())

    def begins(word: str, offset: int) -> Column:
        return F.transform(F.filter("places", lambda x: x["w"] == word), lambda x: x["at"] - offset)

    def starts(key: list[str], chosen: list[int]) -> Column:
        agreed = reduce(F.array_intersect, [begins(key[k], k) for k in chosen])
        return F.filter(agreed, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key))
                                                       == F.array(*map(F.lit, key))))

    def share(notice: list[str], key: list[str], at: Column) -> Column:
        first = at - _phrase_start(notice, key)
        held = [F.when(F.get("words", first + k) == w, rarity[w]).otherwise(0.0) for k, w in enumerate(notice)]
        return sum(held, F.lit(0.0)) / sum(rarity[w] for w in notice)

    located = read.withColumn("places", places)
    located = located.withColumns({f"at{n}": starts(key, a) for n, ((_, _, key), a) in enumerate(zip(notices, anchors))})
    base = F.concat(*[F.col(f"at{n}") for n in range(len(BASE))])

    def labels(count: int) -> Column:
        names = [F.when(F.size(f"at{n}") > 0, F.lit(notices[n][0])) for n in range(count)]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))), ",")

    shares = [F.array_max(F.transform(f"at{n}", partial(share, text, key)))
              for n, (_, text, key) in enumerate(notices)]
    return located.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(len(BASE)).alias("base_labels"), labels(len(notices)).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.greatest(*shares), F.lit(0.0))).alias("score"))

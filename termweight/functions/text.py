"""Column expressions for text: tokens, trimming, file names.

The token rule is the one the whole package shares, for documents and for
queries alike:

* the text is lower-cased (trimming first changes nothing, since tokens never
  hold white space);
* a token is a maximal run of letters (Unicode L), decimal digits (Nd) and
  ``_``, which may also carry nonspacing marks (Mn) after its first
  character, so a letter followed by a combining accent stays one token;
* runs without an ASCII letter ``a``-``z`` are dropped, so ``2018`` and ``é``
  give nothing while ``b2b`` and ``café`` stay.

All expressions are Spark built-ins, evaluated inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A maximal run of letters, digits and '_', with nonspacing marks allowed
# after the first character (Java regular-expression syntax).
TOKEN_PATTERN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*"

# A kept token holds at least one of these.
ASCII_LETTER_PATTERN = "[a-z]"

# Characters removed at both ends of a stored line: U+0000 to U+0020, the set
# the JVM's String.trim() strips.
TRIMMED_CHARS = "".join(chr(code) for code in range(0x21))

# Line breaks that split a text cell into lines: \r\n, \n or a lone \r.
LINE_BREAK_PATTERN = r"\r\n|\n|\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text: Column | str) -> Column:
    """All runs of the token pattern in the lower-cased text, unfiltered."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def is_kept_token(token: Column | str) -> Column:
    """True for runs holding an ASCII letter."""
    return _col(token).rlike(ASCII_LETTER_PATTERN)


def token_array(text: Column | str) -> Column:
    """The kept tokens of a text, in reading order (null for null text).

    Uses a higher-order filter; prefer :func:`explode_tokens` followed by a
    ``where`` on hot paths, which keeps the scan in generated code.
    """
    return F.filter(raw_tokens(text), lambda t: t.rlike(ASCII_LETTER_PATTERN))


def token_set(text: Column | str) -> Column:
    """The distinct kept tokens of a text, sorted, as a query key."""
    return F.array_sort(F.array_distinct(token_array(text)))


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends."""
    return F.trim(_col(c), F.lit(TRIMMED_CHARS))


def base_name(path: Column | str) -> Column:
    """Text after the last '/', the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_name(name: Column | str) -> Column:
    """A base name starting with '_' or '.' marks a hidden file."""
    return _col(name).startswith("_") | _col(name).startswith(".")


def is_visible_path(path: Column | str) -> Column:
    """True when the path's base name is not hidden."""
    return ~is_hidden_name(base_name(path))


def collection_of(path: Column | str) -> Column:
    """The path before its fourth '/', the whole path when it has fewer.

    For ``/data/corpus/a-1/en/x.txt`` this is ``/data/corpus/a-1``.
    """
    return F.substring_index(_col(path), "/", 4)


def split_lines(text: Column | str) -> Column:
    """A text cell as an array of lines, split at \\r\\n, \\n and \\r."""
    return F.split(_col(text), LINE_BREAK_PATTERN, -1)


def query_tokens(spark: SparkSession, query: str | None) -> list[str]:
    """The distinct tokens of one query string, in first-seen order.

    The query is tokenised by the same Spark expression as the corpus so both
    sides agree on every character class. The result is bounded by the length
    of the query text, a driver-side parameter.
    """
    if query is None:
        return []
    row = spark.range(1).select(
        F.array_distinct(token_array(F.lit(query))).alias("tokens")).first()
    return list(row["tokens"] or [])

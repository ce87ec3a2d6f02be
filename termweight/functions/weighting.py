"""Column expressions for term weights.

* ``tf_ln(n) = 1 + ln n`` and ``tf_log10(n) = 1 + log10 n``: sublinear term
  frequency in the two bases in use; ``n >= 1`` always, so no clamp is needed.
* ``idf = log10(1 + (N div df))`` with integer division: a step function that
  gives ``log10 2`` to every term in more than half the documents and 0 when
  ``N < df`` (the row is kept with weight 0).
* ``idf_real = log10(1 + N / df)``, the real-division variant, for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tf_ln(n: Column | str) -> Column:
    return F.lit(1.0) + F.ln(_col(n).cast("double"))


def tf_log10(n: Column | str) -> Column:
    return F.lit(1.0) + F.log10(_col(n).cast("double"))


def tf(n: Column | str, base: str = "log10") -> Column:
    """Sublinear TF in base ``"log10"`` or ``"e"``."""
    if base == "log10":
        return tf_log10(n)
    if base in ("e", "ln"):
        return tf_ln(n)
    raise ValueError(f"unknown logarithm base {base!r}")


def whole_quotient(n_docs: Column | str, df: Column | str) -> Column:
    """``n_docs div df``: SQL integer division on 64-bit integers."""
    return F.call_function("div", _col(n_docs).cast("long"), _col(df).cast("long"))


def idf(n_docs: Column | str, df: Column | str) -> Column:
    """``log10(1 + (n_docs div df))``."""
    return F.log10(F.lit(1.0) + whole_quotient(n_docs, df).cast("double"))


def idf_real(n_docs: Column | str, df: Column | str) -> Column:
    """``log10(1 + n_docs / df)`` with real division."""
    return F.log10(F.lit(1.0) + _col(n_docs).cast("double") / _col(df).cast("double"))

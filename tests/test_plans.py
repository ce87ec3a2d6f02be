"""Physical-plan checks: JVM-side expressions, pushed filters, no pair explosions."""

from __future__ import annotations

import os
from termweight.plans import corpus_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_index_build_stays_in_the_jvm(spark, small_tables):
    plan = _plan(corpus_jobs.corpus_index(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIR_NODES)

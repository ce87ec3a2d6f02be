"""Run one job from the command line.

    python -m termweight JOB FOLDER [--query Q] [--build-id N] [--n-docs N]
                         [--kind K] [--doc-id D] [--output DIR]

or the same arguments after ``spark-submit -m termweight`` style launchers.
JOB is the name of a job function in ``termweight.plans`` or
``termweight.streaming`` (for example ``tfidf_index_job``, ``corpus_search``,
``search_job``). FOLDER is what the job reads: a folder of tables, for
``search_text_folder`` one of text files, and for ``search_index_folder`` and
``search_index_by_prefix`` the output folder of an index build. The result is written as Parquet to ``--output`` (replacing
it) or, without one, its row count and first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from termweight.plans import (
    corpus_jobs,
    index_jobs,
    request_jobs,
    sketch_jobs,
    stored_jobs,
    table_jobs,
    update_jobs,
)
from termweight.session import build_session
from termweight.streaming import jobs as streaming_jobs

MODULES = (corpus_jobs, index_jobs, table_jobs, stored_jobs, request_jobs, update_jobs, sketch_jobs,
           streaming_jobs)

# Names of the second parameter of a job: the folder it reads.
FOLDERS = ("tables_dir", "text_folder", "index_dir")

# Command-line options and the job parameters they set.
OPTIONS = {"query": "query", "build_id": "build_id", "n_docs": "n_docs", "kind": "kind",
           "doc_id": "doc_id"}


def find_job(name: str) -> Callable:
    """The job function called ``name`` (taking a session and a folder)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:1] == ["spark"] and params[1:2] and params[1] in FOLDERS:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="termweight", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--query")
    parser.add_argument("--build-id", type=int)
    parser.add_argument("--n-docs", type=int)
    parser.add_argument("--kind")
    parser.add_argument("--doc-id")
    parser.add_argument("--output")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    job = find_job(args.job)
    accepted = inspect.signature(job).parameters
    kwargs = {param: getattr(args, option) for option, param in OPTIONS.items()
              if getattr(args, option) is not None and param in accepted}
    spark = build_session(app_name=f"termweight-{args.job}")
    result = job(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

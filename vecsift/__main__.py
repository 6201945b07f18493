"""Run one job from the command line (for example under spark-submit).

    python -m vecsift semantic_search /data/tables --out /data/results/hits
    python -m vecsift top_stories /data/tables --show 20

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from vecsift.plans import jobs
from vecsift.session import build_session


def job_names() -> list[str]:
    """Public functions of ``vecsift.plans.jobs`` that take a session and a folder."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vecsift", description="Run one vecsift job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a session started here")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()

"""Run one job from the command line.

    python -m ledgerloom JOB BRONZE_FOLDER [--master local[*]] [--show 20] [--output PATH]

The job's rows are shown, or written as Parquet to ``--output`` (which must not exist).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerloom import jobs
from ledgerloom.session import build_session


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerloom", description="Run a warehouse job.")
    parser.add_argument("job", choices=available_jobs(), metavar="JOB")
    parser.add_argument("source", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: the environment's")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", default=None, help="write the rows as Parquet to this new folder")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"ledgerloom-{args.job}")
    df = getattr(jobs, args.job)(spark, args.source)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

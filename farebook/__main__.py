"""Run one job from the command line.

    python -m farebook <job> <input folder> [--output PATH] [--master local[8]]

Without --output the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse

from farebook import jobs
from farebook.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m farebook", description="Run one farebook job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs.__all__))
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = get_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Run a job by name: ``python -m seriesmart JOB BASE_DIR [--show N | --output PATH]``.

``BASE_DIR`` holds the raw tables, one ``<name>.parquet`` each. Without an option the job's result
is computed and its row count printed; ``--show`` prints the first rows and ``--output`` writes
the result as Parquet, replacing earlier output.
"""

from __future__ import annotations

import argparse
import sys

from seriesmart.plans.jobs import JOBS
from seriesmart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seriesmart", description="Run a seriesmart job over raw tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    group.add_argument("--output", metavar="PATH", help="write the result as Parquet to PATH")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=f"seriesmart-{args.job}")
    result = JOBS[args.job](spark, args.base_dir)
    if args.show is not None:
        result.show(args.show, truncate=False)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over a folder of tables from the command line.

    spark-submit --py-files chaosledger.zip -m chaosledger daily_metrics /data/ledger \\
        --out /data/reports/daily_metrics

    python -m chaosledger daily_run /data/ledger --ledger /data/layers --day 2026-11-30

Without --out the first rows are printed. The job name is a function of
chaosledger.entrypoints.
"""

import argparse
import datetime as dt

from chaosledger import entrypoints
from chaosledger.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="chaosledger")
    parser.add_argument("job", help="a function of chaosledger.entrypoints")
    parser.add_argument("folder", help="folder holding the tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--ledger", help="folder of the lasting layers that a loading job continues")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="the date a daily job covers")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    job = getattr(entrypoints, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job}")
    spark = build_session(f"chaosledger {args.job}")
    given = {name: getattr(args, name) for name in ("ledger", "day") if getattr(args, name)}
    result = job(spark, args.folder, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

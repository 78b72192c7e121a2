"""Command line: run one job over a folder of extracts.

    python -m clinicstar appointment_kpi /data/extracts --out /data/reports/kpi
    python -m clinicstar no_show_heatmap /data/extracts --show 40
    python -m clinicstar --list

``--out`` writes the result as Parquet into a new folder (``--csv`` as CSV
with a header); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import REPORTING_DATE_CONF, DATABASES_CONF, build_session
from .sources import csv_io


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinicstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", help="new folder to write the result into")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--as-of", help="reporting date, yyyy-mm-dd")
    parser.add_argument("--databases", help="keep the tables of jobs that write in lasting databases whose names start with this")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalogue = available()
    if args.list or not args.job:
        for name, fn in sorted(catalogue.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in catalogue or not args.data_dir:
        parser.error("give a job from --list and the extract folder")
    spark = build_session(master=args.master)
    for name, value in ((REPORTING_DATE_CONF, args.as_of), (DATABASES_CONF, args.databases)):
        if value is not None:
            spark.conf.set(name, value)
    result = catalogue[args.job](spark, args.data_dir)
    if args.out and args.csv:
        csv_io.export_csv(result, args.out)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one analysis from the command line.

    python -m wardscope <analysis> <table-folder> [--out PATH] [--format parquet|csv]
    python -m wardscope --list

Without ``--out`` the first rows are shown; with it, the whole result is written
(CSV extracts use the same header, ``NULL`` and text rules as the report extracts).
The patient, drug, ages and diagnosis codes that ``report_tables`` is about can be chosen.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wardscope import jobs
from wardscope.plans import defaults as D
from wardscope.plans.reports import ReportChoices
from wardscope.session import build_session
from wardscope.sources.extracts import write_extract


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wardscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the whole result here")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    about = parser.add_argument_group("report_tables")
    about.add_argument("--subject-id", type=int, default=D.SUBJECT_ID, help="patient of the two profile tables")
    about.add_argument("--drug", default=D.DRUG, help="text in the drug name that picks the patient's admission")
    about.add_argument("--age-range", type=int, nargs=2, default=D.AGE_RANGE, metavar=("FROM", "TO"),
                       help="ages of the cohort, both included")
    about.add_argument("--code-prefix", default=D.CODE_PREFIX, help="start of the cohort's diagnosis codes")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.analysis not in job_names() or not args.folder:
        parser.error(f"choose one of: {', '.join(job_names())}, and give a table folder")
    spark = build_session(f"wardscope-{args.analysis}", master=args.master)
    chosen = {}
    if args.analysis == "report_tables":
        chosen["choices"] = ReportChoices(args.subject_id, args.drug, tuple(args.age_range), args.code_prefix)
    result = getattr(jobs, args.analysis)(spark, args.folder, **chosen)
    if args.out is None:
        result.show(20, truncate=False)
    elif args.format == "csv":
        write_extract(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

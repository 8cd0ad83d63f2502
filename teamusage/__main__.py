"""Run a job from the command line.

    python -m teamusage list
    python -m teamusage run recruits_daily /path/to/extract --show 20
    python -m teamusage run recruit_roster /path/to/extract --out /path/to/new/folder
    python -m teamusage run recruits_by_team /path/to/extract --school "Some College" --start 2024-01-01

``--out`` writes the result as Parquet to a folder that must not exist yet.
Reports use the opening selection unless a filter is given; then only the
given ones restrict. ``--display`` shows a dataset as the dashboard does.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from teamusage import jobs
from teamusage.params import Filters, Scope
from teamusage.plans.presentation import DISPLAYS

FILTERS = ("school", "team", "role", "grad_year", "start", "end")
SCOPE = ("excluded_ids", "plan", "excluded_division")


def job_names() -> list[str]:
    """Every job that takes a session and a source folder."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        # Jobs that keep a store of their own need its folder, so they are called from Python.
        and "root" not in inspect.signature(fn).parameters
        and name not in ("sources", "opening_filters", "database_extract")
    )


def job_options(args: argparse.Namespace) -> dict[str, object]:
    """The filters and scope picked on the command line, as arguments of the
    job. Raises ``ValueError`` where the job takes none."""
    picked: dict[str, object] = {}
    for name, kind, fields in (("filters", Filters, FILTERS), ("scope", Scope, SCOPE)):
        given = {field: getattr(args, field) for field in fields if getattr(args, field) is not None}
        if given and name not in inspect.signature(getattr(jobs, args.job)).parameters:
            raise ValueError(f"{args.job} takes no {name}: {', '.join(given)}")
        if given:
            picked[name] = kind(**given)
    if args.display and args.job not in DISPLAYS:
        raise ValueError(f"{args.job} has no display form")
    return picked


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="teamusage", description="Run a reporting job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="folder to write the result to (Parquet)")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--school", help="school name")
    run.add_argument("--team", help="team name")
    run.add_argument("--role", help="creator role, for example SA")
    run.add_argument("--grad-year", type=int, help="high school graduation year")
    run.add_argument("--start", help="first day, as 2024-01-31")
    run.add_argument("--end", help="last day")
    run.add_argument("--exclude-school", dest="excluded_ids", type=int, action="append", metavar="ID",
                     help="id of a school to leave out; can be repeated")
    run.add_argument("--plan", help="product plan of the questionnaire datasets")
    run.add_argument("--exclude-division", dest="excluded_division", help="division they leave out")
    run.add_argument("--display", action="store_true", help="dashboard labels and row order")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    try:
        options = job_options(args)
    except ValueError as wrong:
        parser.error(str(wrong))

    from teamusage.session import build_session

    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.source_dir, **options)
    if args.display:
        df = DISPLAYS[args.job](df)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

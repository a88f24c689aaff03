"""Run one job from the command line and write its result.

    python -m registrar JOB SOURCE OUTPUT [--set NAME=VALUE ...] [--connect FILE]
                             [--format parquet|json|csv] [--master URL]

JOB is a job name from ``registrar.plans.jobs`` (for example ``access_log_audit``),
SOURCE the folder of input tables or a JDBC URL, OUTPUT a new folder for the result. ``--connect``
names a JSON file with the properties to connect to the database with, such as user and password. ``--set`` gives a
parameter of the job, such as ``--set student_filter=12`` for ``scores_search``.
"""

from __future__ import annotations

import argparse
import inspect
import json

from registrar.plans import jobs
from registrar.session import build_session
from registrar.sources import Database


def main(argv=None) -> None:
    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "apply_change_log_tables")
    parser = argparse.ArgumentParser(prog="python -m registrar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=names)
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--set", metavar="NAME=VALUE", action="append", default=[])
    parser.add_argument("--connect", metavar="FILE", default=None)
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    job, given = getattr(jobs, args.job), {}
    known = inspect.signature(job).parameters
    for name, _, value in (text.partition("=") for text in args.set):
        if name not in list(known)[2:]:
            parser.error(f"{args.job} has no parameter {name}; it takes {', '.join(list(known)[2:]) or 'none'}")
        given[name] = int(value) if "int" in str(known[name].annotation) else value
    spark = build_session(f"registrar-{args.job}", master=args.master)
    source = args.source
    if args.connect:
        with open(args.connect, encoding="utf-8") as file:
            source = Database(source, json.load(file))
    result = job(spark, source, **given)
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", False).json(args.output)
    elif args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()

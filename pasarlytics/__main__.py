"""Run one job from the command line (or through ``spark-submit``).

    python -m pasarlytics list
    python -m pasarlytics run income_month_to_date /data/tables --as-of 2024-11-15 --show 20
    python -m pasarlytics run monthly_report /data/tables --year 2024 --month 10 \\
        --out /data/reports/monthly --format parquet

Jobs are the ``run_<name>`` functions of :mod:`pasarlytics.plans`. Report
parameters given on the command line are passed to the job when it takes
them; the others keep their defaults.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("comparisons", "series", "display", "ingest", "register", "quality", "reports",
                "stream", "loads", "report_text",
                "uploads")
OPERATOR_MODULES = ("compare", "series", "browse", "ranking", "totals", "settlements",
                    "income_merge", "register", "quality", "loads", "file_checks")


def describe(name: str, fn) -> str:
    """First docstring line of a job, or of the operator of the same name."""
    doc = inspect.getdoc(fn)
    if not doc:
        candidates = ([f"pasarlytics.plans.{m}" for m in PLAN_MODULES]
                      + [f"pasarlytics.operators.{m}" for m in OPERATOR_MODULES])
        for module_name in candidates:
            module = importlib.import_module(module_name)
            target = getattr(module, name, None)
            if callable(target) and inspect.getdoc(target):
                doc = inspect.getdoc(target)
                break
    return (doc or "").split("\n")[0]


def jobs() -> dict:
    """Every job by name: ``run_<name>`` functions of the plan modules."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"pasarlytics.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.startswith("run_") and fn.__module__ == module.__name__:
                found[fname[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pasarlytics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder of stored tables, or catalog:<database>")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--year", type=int)
    run.add_argument("--month", type=int)
    run.add_argument("--quarter", type=int)
    run.add_argument("--tenant", action="append", dest="tenants",
                     help="restrict to a tenant; repeat for several")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(f"{name:36s} {describe(name, registry[name])}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pasarlytics.session import build_session
    from pasarlytics.sources.tables import Tables

    spark = build_session(app_name=f"pasarlytics-{args.job}")
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    params = {k: v for k, v in (("as_of", args.as_of), ("year", args.year),
                                ("month", args.month), ("quarter", args.quarter))
              if v is not None and k in accepted}
    tables = Tables(spark, args.tables, tenants=args.tenants)
    result = fn(spark, tables, **params)
    if args.out:
        (result.write.mode("overwrite").format(args.format).option("header", "true")
         .save(args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

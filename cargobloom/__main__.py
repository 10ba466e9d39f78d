"""Run a packaged job from the command line.

    python -m cargobloom country_status /data/latest --show 20
    python -m cargobloom yoy_kpis /data/latest --commercial-week 41 --countries "United States" Germany
    python -m cargobloom product_trend /data/latest --write /data/out/product_trend
    spark-submit --py-files cargobloom.zip cargobloom/__main__.py alert_feed /data/latest

Jobs are the functions of `cargobloom.plans.jobs`. Each option of
`cargobloom.plans.settings.ReportSettings` is a flag. A job takes a data folder holding order_lines, upload_files, airports, country_flags, target_presets and
target_saves as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import fields

from cargobloom.plans import jobs
from cargobloom.plans.settings import STANDARD, ReportSettings
from cargobloom.session import build_session


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in {"lines", "scoped"}
    }


def _add_settings(parser: argparse.ArgumentParser) -> None:
    """A flag for each report setting; lists take several values, or none for an empty list."""
    for field in fields(ReportSettings):
        flag, standard = f"--{field.name.replace('_', '-')}", getattr(STANDARD, field.name)
        if isinstance(standard, bool):
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, default=standard)
        elif isinstance(standard, tuple):
            parser.add_argument(flag, nargs="*", type=int if "years" in field.name else str, default=standard)
        else:
            parser.add_argument(flag, type=type(standard), default=standard)


def read_settings(args: argparse.Namespace) -> ReportSettings:
    values = {f.name: getattr(args, f.name) for f in fields(ReportSettings)}
    return ReportSettings(**{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()})


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="cargobloom", description="Run one packaged report job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("folder", help="data folder with the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="write the result as Parquet to this new folder")
    _add_settings(parser)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"cargobloom-{args.job}")
    job = table[args.job]
    settings = {"s": read_settings(args)} if "s" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **settings)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

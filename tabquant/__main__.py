"""Run one job from the command line.

    python -m tabquant <job> <tables_dir> [--output DIR] [--show N] [--param name=value ...]

``job`` is any job function of ``tabquant.plans.*`` (for example
``yearly_best_symbol`` or ``evaluation_report``). The result is written as
Parquet to ``--output`` (a folder that must not exist yet), or its first rows
are printed with ``--show``. Under ``spark-submit`` the cluster's settings apply; jobs that
store tables write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys
from collections.abc import Callable

from tabquant.plans import admissions, evaluation, gdp, loans, passengers, quote_files, quotes, streams
from tabquant.session import build_session

MODULES = [quotes, quote_files, streams, loans, gdp, evaluation, admissions, passengers]


def jobs() -> dict[str, Callable]:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabquant", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()), metavar="job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--param", action="append", default=[],
                        help="extra job parameter as name=value (Python literal)")
    parser.add_argument("--checkpoint-dir",
                        help="shared folder for stored tables, when the session names none")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(app_name=f"tabquant-{args.job}", extra=extra)
    result = jobs()[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

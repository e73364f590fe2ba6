"""Run one job from the command line.

    python -m stratus <job> <root> [--out PATH] [--format parquet|csv|json] [--show N]

``root`` is the folder holding the ``<table>.parquet`` files.  With ``--out``
the result is written there (replacing what was there); otherwise the first
rows are printed.  ``python -m stratus --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from .plans import backfill, catalog, history, ingest, messages, reports, searches

_MODULES = (searches, messages, backfill, ingest, catalog, reports, history)


def jobs() -> dict[str, Callable]:
    """Every job function: public, defined in a plans module, taking (spark, root)."""
    found: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    found["day_sequence"] = found.pop("day_sequence_rows")
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratus", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(table))
        return 0
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stratus-{args.job}").getOrCreate()
    result = table[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m emberlake <job> <tables_dir> [--name value ...] [--out PATH] [--show N]

Parameters are passed to the job by name; values are read as JSON when they parse
(numbers, true/false, null, lists) and as text otherwise. Without ``--out`` the first
rows are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from .operators import (alerts, bulletins, confirmations, detections, events, feed_parse, followups, forecast, heat, keys,
                        layers, nearest_weather, perimeters, quality, risk_alerts, spatial, stats, tiles, updates, users,
                        verification, weather)
from .plans import ingest, layout, reprocess, tables
from .session import build_session
from .sources import feeds
from .sources import tables as stored_tables

MODULES = [detections, alerts, users, feeds, stored_tables, feed_parse, keys, ingest, tables, layers, quality,
           updates, spatial, weather, events, stats, tiles, heat, verification, risk_alerts, forecast, nearest_weather,
           confirmations, perimeters, bulletins, followups, layout, reprocess]


def jobs() -> dict:
    """Every public function of the job modules whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emberlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to list them")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args, rest = parser.parse_known_args(argv)
    catalog = jobs()
    if args.job == "list":
        for name in sorted(catalog):
            print(name)
        return 0
    if args.job not in catalog or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; use 'list'")
    params = {}
    for i in range(0, len(rest), 2):
        if not rest[i].startswith("--") or i + 1 >= len(rest):
            parser.error(f"parameters come as --name value pairs, got {rest[i:i + 2]}")
        params[rest[i][2:].replace("-", "_")] = _value(rest[i + 1])
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run a named query or job over a dataset folder.

    python -m benchlake QUERY ROOT [--out PATH] [--show N] [--master local[8]]

ROOT holds the input tables as ``<name>.parquet``. With ``--out`` the result is
written as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from . import session
from .plans import jobs, queries


def _catalog() -> dict:
    found = {}
    for module in (queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    catalog = _catalog()
    parser = argparse.ArgumentParser(prog="benchlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=sorted(catalog))
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = session.build("benchlake", master=args.master)
    df = catalog[args.query](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run one named query over a raw folder and write or show its result.

    python -m shelfwise QUERY RAW_FOLDER [--out PATH] [--show N] [--master local[8]]

On a cluster, submit with spark-submit and the platform's master; the result
is written as Parquet to --out (replacing it) or the first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from shelfwise.plans import queries as Q
from shelfwise.streaming import feeds


def available() -> dict:
    found = {}
    for mod in (Q, feeds):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    queries = available()
    p = argparse.ArgumentParser(prog="shelfwise", description=__doc__.splitlines()[0])
    p.add_argument("query", choices=sorted(queries))
    p.add_argument("folder", help="folder holding the raw Parquet inputs")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = p.parse_args(argv)

    from pyspark.sql import SparkSession

    from shelfwise.session import RECOMMENDED_CONF, build_session
    if args.master:
        spark = build_session(args.master)
    else:
        b = SparkSession.builder.appName(f"shelfwise-{args.query}")
        for k, v in RECOMMENDED_CONF.items():
            b = b.config(k, v)
        spark = b.getOrCreate()
    df = queries[args.query](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

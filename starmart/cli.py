"""Command line: run one query over a folder of raw sources and show or store its rows.

    python -m starmart --list
    python -m starmart top_categories /data/raw --show 10
    python -m starmart fact_sales /data/raw --out /data/star/fact_sales --format parquet

Queries are the ``(spark, root)`` functions of :mod:`starmart.plans`. Stored outputs
are replaced on a rerun. Without ``--master`` the environment names the master
(``spark-submit``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart.plans import audits, insights, jobs, reports, segmentation, star_tables

_MODULES = (audits, star_tables, reports, segmentation, insights, jobs)


def available_queries() -> dict:
    """Query name → ``(spark, root)`` function, for every runnable query of the library."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "root"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run one retail analytics query.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <source>.parquet for each raw source, or CSV files and a manifest.json")
    parser.add_argument("--list", action="store_true", help="list the available queries")
    parser.add_argument("--out", help="store the rows at this path instead of showing them")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not storing")
    parser.add_argument("--master", help="Spark master, passed on unchanged (for example yarn or local[8])")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.list:
        print("\n".join(queries))
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"give a query ({', '.join(queries)}) and the raw folder")

    from starmart.session import cluster_session

    spark = cluster_session(args.master)
    df = queries[args.query](spark, args.root)
    if args.out:
        if args.format == "csv":
            from starmart.sources.csv import write_csv

            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
        print(f"{args.query}: stored at {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the catalogue jobs or a named query.

    python -m larder query NAME --tables FOLDER [--out PATH]
    python -m larder run --root ROOT --files PATH [--incremental]
    python -m larder list

``query`` runs one named query over a folder of catalogue tables and writes the result
as Parquet (or shows the first rows). ``run`` loads the dump or export files found at PATH
into bronze, merges silver and rebuilds gold in the store at ROOT.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _query_names() -> list[str]:
    from larder.plans import queries

    skip = {"table", "dump", "silver", "store", "committed_bronze"}
    return sorted(
        n
        for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_") and n not in skip
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    q.add_argument("--out", help="write the result to this new path as Parquet instead of showing it")
    r = sub.add_parser("run", help="export files -> bronze -> silver -> gold")
    r.add_argument("--root", required=True, help="store folder for the layer tables")
    r.add_argument("--files", "--exports", "--dump", dest="files", required=True, help="path or glob of dump or export files of any size, each with its own header (.gz allowed)")
    r.add_argument("--incremental", action="store_true", help="merge only new bronze loads into silver (newest wins)")
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0
    spark = SparkSession.builder.appName(f"larder-{args.command}").getOrCreate()
    if args.command == "query":
        from larder.plans import queries

        if args.name not in _query_names():
            parser.error(f"unknown query {args.name!r}")
        df = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0
    from larder.plans import jobs
    from larder.sources.lakehouse import LayerStore

    jobs.run_from_dump(LayerStore(spark, args.root), args.files, incremental=args.incremental).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

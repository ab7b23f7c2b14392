"""Command line: run a named query over a data folder, or load feed files into a warehouse.

    python -m strata <query> <data_dir> [--rows N] [--master local[8]]
    python -m strata load <folder of feed files> --warehouse <root> [--mode incremental]
    python -m strata --list
"""

from __future__ import annotations

import argparse
import sys

from strata.queries.catalog import QUERIES
from strata.session import build_session
from strata.warehouse.catalog import Warehouse
from strata.warehouse.control import Clock
from strata.warehouse.files import load_from_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--warehouse", help="root folder of the warehouse that load fills")
    parser.add_argument("--mode", default="snapshot", help="snapshot or incremental")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, job in QUERIES.items():
            print(f"{name:32s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query == "load":
        if not (args.data_dir and args.warehouse):
            parser.error("load needs a folder of feed files and --warehouse")
        wh = Warehouse(build_session(master=args.master), args.warehouse).create()
        for table in load_from_files(wh, args.data_dir, args.mode, Clock(), "csv_feed").loads:
            print(f"{table.table:32s} {table.rows_inserted}")
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error("give a known query name and a data folder")
    spark = build_session(master=args.master)
    QUERIES[args.query](spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

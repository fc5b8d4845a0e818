"""Run one named query from the command line.

    python -m loanscope QUERY FOLDER [--out PATH] [--rows N] [--master URL]

FOLDER holds the raw Parquet tables. Without ``--out`` the first rows are
printed; with it the whole result is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from loanscope import queries
from loanscope.session import build_session


def query_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == queries.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="loanscope", description="Run a named query.")
    parser.add_argument("query", choices=query_names())
    parser.add_argument("folder", help="folder of the raw Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

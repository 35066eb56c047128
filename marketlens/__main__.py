"""Command line: ``python -m marketlens list`` or ``run NAME --data DIR [--out PATH]``."""

from __future__ import annotations

import argparse

from marketlens.plans.catalog import JOBS
from marketlens.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="marketlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet; otherwise show it")
    args = parser.parse_args()
    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = build_session(f"marketlens-{args.name}")
    df = JOBS[args.name](spark, args.data)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()

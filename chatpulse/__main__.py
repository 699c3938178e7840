"""Run one batch report: ``python -m chatpulse <query> <data_dir> <out_dir>``.

Plain reports are written as Parquet to ``out_dir`` (which must not exist);
jobs that publish their own layout (topic folders, the partitioned history
report, the quarantine table) write it under ``out_dir``.  ``--list`` prints
the available names.

``python -m chatpulse ingest``, ``analytics`` and ``promotion`` run the live
jobs; see :mod:`chatpulse.streaming.commands`.
"""

from __future__ import annotations

import argparse
import sys

from chatpulse.plans.catalog import BATCH_QUERIES, WRITING_JOBS
from chatpulse.session import build_session
from chatpulse.streaming import commands


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in commands.JOBS:
        return commands.main(argv)
    parser = argparse.ArgumentParser(prog="python -m chatpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted([*BATCH_QUERIES, *WRITING_JOBS])))
        return 0
    if not (args.data_dir and args.out_dir):
        parser.error("query, data_dir and out_dir are required")
    spark = build_session(f"chatpulse-{args.query}")
    if args.query in WRITING_JOBS:
        WRITING_JOBS[args.query](spark, args.data_dir, out_dir=args.out_dir)
    elif args.query in BATCH_QUERIES:
        BATCH_QUERIES[args.query](spark, args.data_dir).write.parquet(args.out_dir)
    else:
        parser.error(f"unknown query {args.query!r}; see --list")
    return 0


if __name__ == "__main__":
    sys.exit(main())

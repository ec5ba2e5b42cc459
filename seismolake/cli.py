"""Command line: run one whole ingest (both lookup lists, then the event feed) over landed answers.

    python -m seismolake.cli --inputs <folder with the answer tables> --lake <lake root>

Exits 0 when every load succeeded and 1 otherwise, after printing one line per entity.
"""

from __future__ import annotations

import argparse
import sys

from .plans.entry_run import ingest_entry_run
from .plans.lake import Lake
from .session import build_session
from .sources.tables import feed_responses, lookup_responses


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--inputs", required=True, help="folder holding the landed answer tables")
    parser.add_argument("--lake", required=True, help="root folder of the lake tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result, ok = ingest_entry_run(spark, lookup_responses(spark, args.inputs),
                                  feed_responses(spark, args.inputs), Lake(args.lake))
    for row in result.collect():
        print(f"{row.entity}\t{row.outcome}\t{row.rows}")
    print("run ok" if ok else "run failed")
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())

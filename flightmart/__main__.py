"""Command line: rebuild tables or run a named job, for schedulers.

    python -m flightmart refresh --source DIR --layer silver --table booking [--batch YYYYMMDD]
    python -m flightmart batch --source DIR [--batch YYYYMMDD]
    python -m flightmart daily --home DIR --exports DIR --source DIR [--batch YYYYMMDD]
    python -m flightmart job NAME --source DIR --out DIR

``daily`` lands the CSV exports ``<exports>/<table>`` and the newer bookings of the source, and
rebuilds silver and gold from them; tables and load mark stay under ``--home`` for the next day.
``refresh`` and ``batch`` print what they wrote; ``job`` writes the job's result as Parquet.
The session comes from ``spark-submit`` or the environment; ``--cluster`` applies the
large-cluster settings of ``flightmart.session.CLUSTER_CONF``.
"""

from __future__ import annotations

import argparse
import sys

from flightmart import DEFAULT_BATCH
from flightmart.plans import (
    analytics,
    batch,
    checks,
    erasure,
    feed,
    ingest,
    largescale,
    network,
    reports,
)
from flightmart.plans.daily import daily_run
from flightmart.session import build_session
from flightmart.sources.tables import read_source

MODULES = (reports, analytics, checks, feed, network, largescale, ingest, batch,
           erasure)


def job_table() -> dict:
    """Every job function ``<name>_job(spark, source_dir)`` by name."""
    out = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                out[attr[: -len("_job")]] = getattr(module, attr)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flightmart")
    parser.add_argument("--cluster", action="store_true")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--source", required=True)
    r.add_argument("--layer", required=True, choices=batch.LAYERS)
    r.add_argument("--table", required=True, choices=batch.TABLE_NAMES)
    r.add_argument("--batch", default=DEFAULT_BATCH)
    b = sub.add_parser("batch")
    b.add_argument("--source", required=True)
    b.add_argument("--batch", default=DEFAULT_BATCH)
    d = sub.add_parser("daily")
    for option in ("--home", "--exports", "--source"):
        d.add_argument(option, required=True)
    d.add_argument("--batch", default=DEFAULT_BATCH)
    j = sub.add_parser("job")
    j.add_argument("name", choices=sorted(job_table()))
    j.add_argument("--source", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(cluster=args.cluster)
    if args.command == "refresh":
        batch.refresh_table(spark, args.source, args.layer, args.table, args.batch).show()
    elif args.command == "batch":
        batch.medallion_batch_run(spark, args.source, args.batch).show(truncate=False)
    elif args.command == "daily":
        files = {t: f"{args.exports}/{t}" for t in batch.TABLE_NAMES if t != "booking"}
        daily_run(spark, args.home, files, read_source(spark, args.source, "booking"),
                  args.batch).show()
    else:
        job_table()[args.name](spark, args.source).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

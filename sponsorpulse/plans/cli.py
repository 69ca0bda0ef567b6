"""Command line for scheduled runs, e.g. ``spark-submit -m sponsorpulse.plans.cli daily ...``.

    python -m sponsorpulse.plans.cli daily   --store ROOT --landed DIR [--as-of YYYY-MM-DD]
    python -m sponsorpulse.plans.cli refresh --store ROOT

``daily`` reads the landed ``studies``, ``security_responses`` and
``job_pages`` tables from DIR and runs register, enrich, collect and refresh
against the store at ROOT; ``refresh`` only rebuilds the models.  ``--seed``
first copies the landed ``sponsors`` and ``job_counts`` tables into a store
that holds neither yet (a one-time import).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from sponsorpulse.plans import jobs
from sponsorpulse.plans.models import refresh_models
from sponsorpulse.sources.store import LakeStore
from sponsorpulse.sources.tables import read_table


def seed_store(store: LakeStore, sponsors_df, job_counts_df) -> None:
    """Import a dimension and an observation history into a store that holds neither."""
    if store.current_version_path("sponsors") is not None or store.exists(store.job_counts_path):
        raise RuntimeError(f"{store.root} already holds sponsors or observations; not seeding")
    store.publish_sponsors(sponsors_df)
    store.load_observations(job_counts_df)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sponsorpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="register, enrich, collect and refresh")
    daily.add_argument("--store", required=True)
    daily.add_argument("--landed", required=True)
    daily.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    daily.add_argument("--seed", action="store_true", help="import the landed dimension and history first")
    refresh = sub.add_parser("refresh", help="rebuild the silver table and the gold views")
    refresh.add_argument("--store", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sponsorpulse-{args.command}").getOrCreate()
    if args.command == "refresh":
        refresh_models(LakeStore(spark, args.store))
        return 0
    store = LakeStore(spark, args.store)
    if args.seed:
        seed_store(store, read_table(spark, args.landed, "sponsors"), read_table(spark, args.landed, "job_counts"))
    rates = jobs.daily_refresh_run(
        store,
        read_table(spark, args.landed, "studies"),
        read_table(spark, args.landed, "security_responses"),
        read_table(spark, args.landed, "job_pages"),
        args.as_of,
    )
    print(f"listed sponsors with growth rates: {rates.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

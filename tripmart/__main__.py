"""Command line: ``spark-submit -m tripmart ...`` or ``python -m tripmart ...``.

    python -m tripmart build   --source DIR --root DIR [--database NAME]
    python -m tripmart question NAME --source DIR
    python -m tripmart ingest  --landing DIR --store DIR --checkpoint DIR

``build`` runs the monthly load (stage, star, checks, publish when clean) and
prints one line per table; ``question`` prints one of the questions over a
freshly built star; ``ingest`` loads every file that landed since the last run.
"""

from __future__ import annotations

import argparse

from tripmart import jobs
from tripmart.plans.warehouse import warehouse_build
from tripmart.session import get_session
from tripmart.streaming.ingest import ingest_landed_trips

QUESTIONS = [
    "daily_revenue", "avg_trip_distance", "avg_passenger_count", "daily_trip_duration",
    "payment_type_share", "hourly_demand_rank", "top_borough_routes", "weekday_part_of_day_revenue",
    "rate_code_revenue", "monthly_kpi_summary", "top_zone_routes", "pickup_zone_demand",
    "daily_hourly_demand", "daily_payment_mix", "vendor_daily_revenue", "fact_anomaly_report",
    "approx_daily_amount_quantiles", "approx_daily_distinct_routes", "check_primary_keys",
    "check_foreign_keys", "check_not_null", "check_domains", "orphan_code_values",
    "location_key_conflicts", "duplicate_trip_groups", "resent_trip_overlap", "raw_trip_schema_check",
    "detect_reporting_period", "cleaning_rule_counts",
]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripmart")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="stage, model, check and publish one month")
    build.add_argument("--source", required=True, help="folder with trip_records and zone_lookup")
    build.add_argument("--root", required=True, help="folder for staging and warehouse tables")
    build.add_argument("--database", help="catalog database to publish to when clean")
    question = sub.add_parser("question", help="print one question over the month's star")
    question.add_argument("name", choices=QUESTIONS)
    question.add_argument("--source", required=True)
    ingest = sub.add_parser("ingest", help="load newly landed trip files once")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = get_session()
    if args.command == "build":
        out = warehouse_build(spark, jobs.trips(spark, args.source), jobs.zones(spark, args.source),
                              args.root, database=args.database)
        out.show(truncate=False)
    elif args.command == "question":
        getattr(jobs, args.name)(spark, args.source).show(100, truncate=False)
    else:
        ingest_landed_trips(spark, args.landing, args.store, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()

"""Command line for the publishing jobs.

    python -m bonusguard weekly-report --source DIR --target DIR
    python -m bonusguard entry --source DIR --target DIR --city 3412 [--week 2 --year 2027]
    python -m bonusguard refresh --source DIR --target DIR [--cutoff 2027-01-11T00:00:00]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from bonusguard.plans import publish
from bonusguard.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bonusguard", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["weekly-report", "entry", "refresh"])
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--target", required=True, help="folder of the report tables")
    parser.add_argument("--city")
    parser.add_argument("--week", type=int)
    parser.add_argument("--year", type=int)
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--cutoff", type=dt.datetime.fromisoformat)
    args = parser.parse_args(argv)

    spark = build_session("bonusguard-" + args.job)
    targets = publish.ReportTargets.under(args.target)
    if args.job == "weekly-report":
        written = publish.weekly_fraud_report(spark, args.source, targets)
    elif args.job == "entry":
        written = publish.city_week_report_entry(
            spark, args.source, args.city, args.week, args.year, args.as_of, targets
        )
    else:
        written = publish.incremental_report_refresh(spark, args.source, args.cutoff, targets)
    print(f"{written.count()} summary rows written")
    return 0


if __name__ == "__main__":
    sys.exit(main())

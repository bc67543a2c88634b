"""Counter corrections agree with a brute-force reading of the rule on dense snapshots."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from bonusguard.operators.counters import counter_corrections
from bonusguard.sources.schemas import INPUT_SCHEMAS


def brute_force(rows):
    """Per row with time and counter: the largest counter at the greatest earlier time of
    its group; keep distinct rows below it."""
    out = set()
    for driver, ext, counter, ts, week, year, city in rows:
        if ts is None or counter is None:
            continue
        group = [r for r in rows if (r[0], r[6], r[5], r[4]) == (driver, city, year, week)]
        earlier = [r[3] for r in group if r[3] is not None and r[2] is not None and r[3] < ts]
        if not earlier:
            continue
        last = max(earlier)
        previous = max(r[2] for r in group if r[3] == last and r[2] is not None)
        if counter < previous:
            out.add((int(driver), city, year, week, ts, counter, previous))
    return out


def test_matches_brute_force_on_dense_made_up_snapshots(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for driver in (1, 2, 3):
        for _ in range(120):
            # Few hours, many minutes: several snapshots share an hour or a timestamp.
            ts = base + dt.timedelta(hours=rng.randrange(6), minutes=rng.randrange(0, 60, 7))
            counter = rng.choice([None] + list(range(20)))
            rows.append((Decimal(driver), "E", counter, rng.choice([ts, ts, None]), 10, 2026, 7))
    rows += rows[:30]  # exact copies
    df = spark.createDataFrame(rows, INPUT_SCHEMAS["counter_history"])
    got = {
        (int(r.driver_id), r.launch_region_id, r.year, r.week, r.update_ts, r.successful_order_counter, r.previous_counter)
        for r in counter_corrections(df).collect()
    }
    assert got == brute_force(rows)
    assert got  # the made-up data does contain corrections

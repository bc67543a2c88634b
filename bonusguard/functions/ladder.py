"""The weekly bonus ladder.

A plan is a list of tiers `(trips_needed, bonus, previous_bonus)`. The payout for a weekly
trip count `n` is the `previous_bonus` of the tier with the smallest `trips_needed` above
`n`; when no tier lies above `n`, it is the `bonus` of the highest tier. Only the top
tier's `bonus` is ever read: lower payouts come from the next tier up. For a consistent
plan this equals "the bonus of the highest tier reached"; for an inconsistent one it does
not, and the ladder is what is paid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_tiers(tiers: Column) -> Column:
    """Tiers sorted by `trips_needed`, ascending (a valid plan has distinct thresholds, so
    the natural struct order is the threshold order)."""
    return F.array_sort(tiers)


def ladder(n: Column, tiers_asc: Column) -> Column:
    """Payout for trip count `n` under a valid plan whose tiers are sorted ascending."""
    above = F.filter(tiers_asc, lambda t: t["trips_needed"] > n)
    top = F.get(tiers_asc, F.size(tiers_asc) - 1)
    return F.coalesce(F.get(above, 0)["previous_bonus"], top["bonus"]).cast("bigint")

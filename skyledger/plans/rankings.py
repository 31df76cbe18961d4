"""Rankings of carriers and destinations by mean total delay.

Batch rankings use the strict policy; running rankings use the lenient one.
A group keeps up to ``k`` items with the smallest ``(mean, item)``: equal means
go to the smaller code in binary string order.  Means are never rounded here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.aggregates import mean_by_key
from skyledger.operators.ranking import bottom_k, top_k_per_group
from skyledger.plans.delays import POLICIES, with_flight_date, with_policy_totals


def rank_by_mean_delay(totals: DataFrame, group, item: str, total: str, k: int = 10) -> DataFrame:
    """Mean of ``total`` per group and item, and the ``k`` best items per group.

    ``totals`` holds one row per flight line with the chosen total; rows with
    a null total are ignored.  Columns: group..., rank, item, avg_delay.
    """
    group = list(group)
    means = mean_by_key(totals.where(F.col(total).isNotNull()), [*group, item], total, "avg_delay")
    return rank_means(means, group, item, k)


def rank_means(means: DataFrame, group, item: str, k: int = 10) -> DataFrame:
    """Rank precomputed means (``avg_delay``) as ``rank_by_mean_delay`` does."""
    group = list(group)
    if group:
        ranked = top_k_per_group(means, group, [F.col("avg_delay").asc(), F.col(item).asc()], k)
    else:
        ranked = bottom_k(means, "avg_delay", item, k)
    return ranked.select(*group, "rank", item, "avg_delay")


def delay_sums(flights: DataFrame, policy: str = "strict") -> DataFrame:
    """Sum and number of the policy's totals per origin, dest and carrier:
    all that the rankings by origin and by route need of the flight lines."""
    total = POLICIES[policy]
    t = with_policy_totals(flights).where(F.col(total).isNotNull())
    return t.groupBy("origin", "dest", "carrier").agg(F.sum(total).alias("delay_sum"), F.count(F.lit(1)).alias("flights"))


def rank_sums(sums: DataFrame, group, item: str, k: int = 10, flights: str = "flights") -> DataFrame:
    """The ranking by mean delay from ``delay_sum`` and the count ``flights``."""
    mean = (F.sum("delay_sum") / F.sum(flights)).alias("avg_delay")
    return rank_means(sums.groupBy(*group, item).agg(mean), group, item, k)


def _totals(flights: DataFrame, policy: str) -> tuple[DataFrame, str]:
    return with_policy_totals(flights), POLICIES[policy]


def best_carriers(flights: DataFrame, k: int = 10, policy: str = "strict") -> DataFrame:
    t, total = _totals(flights, policy)
    return rank_by_mean_delay(t, [], "carrier", total, k)


def best_carriers_by_origin(flights: DataFrame, k: int = 10, policy: str = "strict") -> DataFrame:
    t, total = _totals(flights, policy)
    return rank_by_mean_delay(t, ["origin"], "carrier", total, k)


def best_destinations_by_origin(flights: DataFrame, k: int = 10, policy: str = "strict") -> DataFrame:
    t, total = _totals(flights, policy)
    return rank_by_mean_delay(t, ["origin"], "dest", total, k)


def best_carriers_by_route(flights: DataFrame, k: int = 10, policy: str = "strict") -> DataFrame:
    t, total = _totals(flights, policy)
    return rank_by_mean_delay(t, ["origin", "dest"], "carrier", total, k)


def monthly_best_carriers(flights: DataFrame, k: int = 10, policy: str = "strict") -> DataFrame:
    """Per calendar month of the flight date, the ``k`` best carriers."""
    t, total = _totals(with_flight_date(flights), policy)
    t = t.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    return rank_by_mean_delay(t, ["month"], "carrier", total, k)

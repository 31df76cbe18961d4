"""Delay prediction from schedule features.

Days 1 to 21 of each month train the model; days 22 on are predicted.  The
prediction is the carrier's mean delay plus a correction: what flights of the
same hour, origin, destination, weekday and month have on average beyond
their carriers' means, shrunk where flights are few.  The correction is tried
on the last training days first and weighs nothing unless it clearly helps
there, so the model falls back to the carrier means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numerals import whole_number_value
from skyledger.plans.delays import with_flight_date, with_policy_totals
from skyledger.sources.sinks import scratch_root

TRAIN_LAST_DAY = 21
#: Training days after this one tell how far to trust the correction.
FIT_LAST_DAY = 14


def labelled_rows(flights: DataFrame) -> DataFrame:
    t = with_flight_date(with_policy_totals(flights)).withColumn("_t", whole_number_value("crs_dep_time"))
    t = t.where(F.col("date").isNotNull() & F.col("_t").isNotNull() & F.col("zero_fill_total").isNotNull())
    return t.select(
        "file_name",
        "line_no",
        "carrier",
        "origin",
        "dest",
        F.month("date").alias("month"),
        F.dayofweek("date").alias("day_of_week"),
        F.when(F.col("_t").between(0, 2400), F.floor(F.col("_t") / 100)).cast("int").alias("hour"),
        F.dayofmonth("date").alias("day"),
        F.col("zero_fill_total").alias("label"),
    )


#: Features of the correction; a null hour stands for an impossible time.
CORRECTED_BY = ("hour", "origin", "dest", "day_of_week", "month")
#: Flights at which a feature value's own mean counts half.
SHRINKAGE = 50


def _corrected(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``base``, the carrier's mean label in ``train``, and ``correction``."""
    means = train.groupBy("carrier").agg(F.avg("label").alias("base"))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    rows = rows.join(means, "carrier", "left").fillna(overall, ["base"])
    excess = train.join(means, "carrier").withColumn("excess", F.col("label") - F.col("base"))
    correction = F.lit(0.0)
    for feature in CORRECTED_BY:
        effect = excess.groupBy(F.col(feature).alias("_value")).agg(
            (F.sum("excess") / (F.count("*") + SHRINKAGE)).alias(f"_{feature}")
        )
        rows = rows.join(effect, rows[feature].eqNullSafe(effect["_value"]), "left").drop("_value")
        correction += F.coalesce(f"_{feature}", F.lit(0.0))
    return rows.withColumn("correction", correction)


def _weight(tried: DataFrame) -> float:
    """The correction's best weight on rows it was not fitted on, or 0 if its
    benefit is within three standard errors of none."""
    gain = (F.col("label") - F.col("base")) * F.col("correction")
    total, squares, spread = tried.agg(F.sum(gain), F.sum(F.col("correction") ** 2), F.sum(gain * gain)).first()
    if not squares or total < 3 * spread**0.5:
        return 0.0
    return min(1.0, total / squares)


def delay_prediction(flights: DataFrame) -> DataFrame:
    """Predicted zero-fill delay for every test row (days 22 on)."""
    scratch_root(flights.sparkSession)
    rows = labelled_rows(flights).checkpoint()
    early, train = rows.where(F.col("day") <= FIT_LAST_DAY), rows.where(F.col("day") <= TRAIN_LAST_DAY)
    weight = _weight(_corrected(early, train.where(F.col("day") > FIT_LAST_DAY)))
    predicted = _corrected(train, rows.where(F.col("day") > TRAIN_LAST_DAY))
    return predicted.select(
        "file_name", "line_no", (F.col("base") + weight * F.col("correction")).alias("predicted_delay")
    )

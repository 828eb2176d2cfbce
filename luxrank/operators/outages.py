"""Outages of single lights, from the survey nights on which their readings were low."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxrank.operators.registry import KEY
from luxrank.settings import ScoreSettings

HALF_DAY_S = 43_200


def survey_night(time: Column) -> Column:
    """The date on which a night starts; nights run from noon to noon UTC in any session time zone."""
    days = F.floor((F.unix_seconds(time) - HALF_DAY_S) / (2 * HALF_DAY_S))
    return F.date_from_unix_date(days.cast("int"))


def outage_episodes(matches: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
    """The longest runs of dark nights of each asset, with no lit night between them.

    A night with readings is dark when its low share reaches the Critical cut,
    and lit otherwise. Nights without readings don't end a run. Readings
    without a capture time are left out. ``next_lit_night`` is null while the
    light has not been seen lit again.

    Readings are summed per asset and night first, so the windows hold one row
    per survey night of an asset, however many readings it has.
    """
    nights = (
        matches.where(F.col("captured_at").isNotNull())
        .groupBy(*KEY, survey_night(F.col("captured_at")).alias("night"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("low_performance").alias("low"))
        .withColumn("dark", F.col("low") / F.col("readings") >= settings.critical_cut)
    )
    # Each lit night opens a new run, which the dark nights after it belong to.
    run = F.count_if(~F.col("dark")).over(Window.partitionBy(*KEY).orderBy("night"))
    dark = F.col("dark")
    runs = (
        nights.withColumn("run", run)
        .groupBy(*KEY, "run")
        .agg(
            F.min(F.when(dark, F.col("night"))).alias("first_night"),
            F.max(F.when(dark, F.col("night"))).alias("last_night"),
            F.count_if(dark).alias("dark_nights"),
            F.sum(F.when(dark, F.col("readings"))).alias("reading_count"),
            F.min(F.when(~dark, F.col("night"))).alias("lit_night"),
        )
    )
    next_lit = F.lead("lit_night").over(Window.partitionBy(*KEY).orderBy("run"))
    return (
        runs.withColumn("next_lit_night", next_lit)
        .where("dark_nights > 0")
        .select(*KEY, "first_night", "last_night", "dark_nights", "reading_count", "next_lit_night")
    )

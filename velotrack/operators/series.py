"""Series of thefts: reports that lie close together in place and time, linked to each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrack.operators.audits import duplicate_reports
from velotrack.operators.components import connected_components
from velotrack.operators.occurrence import drop_undated
from velotrack.schema import ROW_ID
from velotrack.workspace import checkpointed, stored_keys

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")
#: Thefts of one cell in one period: a cube less than ``metres`` across, and a span of ``days``.
CELL = ("cell_x", "cell_y", "cell_z", "period")
#: The edge of the cubes in which thefts of different cells meet, in multiples of ``metres``.
BLOCK = 4


def _seconds(at: str) -> Column:
    """A wall-clock time in seconds, whatever the session's time zone."""
    days = F.datediff(F.col(at).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)


def _located_thefts(master: DataFrame, metres: float, span: int) -> DataFrame:
    """Dated thefts with a usable location: event, time, place in metres from the earth's centre, and cell."""
    lat, lon = F.col("LAT_WGS84"), F.col("LONG_WGS84")
    usable = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    ring = EARTH_RADIUS * F.cos(F.radians(lat))
    place = [ring * F.cos(F.radians(lon)), ring * F.sin(F.radians(lon)), EARTH_RADIUS * F.sin(F.radians(lat))]
    edge = metres / 1.74  # a little less than metres / sqrt(3)
    repeats = stored_keys(duplicate_reports(master).select(ROW_ID))
    rows = (drop_undated(master).where(usable).join(repeats, ROW_ID, "left_anti")
            .select(ROW_ID, "EVENT_UNIQUE_ID", _seconds("occ_ts").alias("at"),
                    *(value.alias(axis) for value, axis in zip(place, AXES))))
    return rows.select("*", *(F.floor(F.col(axis) / edge).alias(f"cell_{axis}") for axis in AXES),
                       F.floor(F.col("at") / span).alias("period"))


def _links_between_groups(places: DataFrame, metres: float, span: int) -> DataFrame:
    """``(a, b)`` for each two groups that have thefts close to each other.

    A place is sent to every block that its surroundings touch, in its own period and the next one,
    and meets the places that lie there. Two places of one period are close in time anyway; of two
    periods in a row, the last theft of one and the first of the other decide.
    """
    block = BLOCK * metres
    blocks = [f"block_{axis}" for axis in AXES]
    there = places.select("*", *(F.floor(F.col(axis) / block).alias(name) for axis, name in zip(AXES, blocks)))
    sent = places.withColumn("own_period", F.col("period")).withColumn(
        "period", F.explode(F.array("period", F.col("period") + 1)))
    for axis, name in zip(AXES, blocks):
        sent = sent.withColumn(name, F.explode(F.sequence(F.floor((F.col(axis) - metres) / block),
                                                          F.floor((F.col(axis) + metres) / block))))
    a, b = sent.alias("a"), there.alias("b")
    # The straight line between two places that are ``metres`` apart along the surface.
    chord = 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))
    square = sum(((F.col(f"a.{axis}") - F.col(f"b.{axis}")) ** 2 for axis in AXES), F.lit(0.0))
    same_period = F.col("a.own_period") == F.col("b.period")
    close_in_time = F.when(same_period, F.col("a.theft_group") < F.col("b.theft_group")).otherwise(
        F.col("b.first") - F.col("a.last") <= span)
    joined = a.join(b, (F.col("a.period") == F.col("b.period"))
                    & F.expr(" AND ".join(f"a.{name} = b.{name}" for name in blocks)))
    return (joined.where(close_in_time & (square <= chord * chord))
            .select(F.col("a.theft_group").alias("a"), F.col("b.theft_group").alias("b")).distinct())


def theft_series(master: DataFrame, metres: float = 100.0, days: int = 7) -> DataFrame:
    """``ROW_ID, series_id`` of the thefts that belong to a series.

    Two thefts are linked if they are at most ``metres`` and ``days`` apart. Thefts linked directly or
    through others form a group, and a group with at least two police events is a series, named
    after its smallest ``ROW_ID``. Repeated reports and those without a readable time or a usable
    location are left out.

    Thefts of one cell and period are always linked, so they are one node from the start, however
    many there are. A place with many thefts in a period is compared once, and two groups get one link,
    however many of their places are close.
    """
    span = days * 86400
    thefts = checkpointed(_located_thefts(master, metres, span))
    groups = checkpointed(thefts.groupBy(*CELL).agg(
        F.min(ROW_ID).alias("theft_group"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.min("EVENT_UNIQUE_ID").alias("least_event"), F.max("EVENT_UNIQUE_ID").alias("last_event")))
    places = (thefts.groupBy(*CELL, *AXES).agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .join(groups.select(*CELL, "theft_group"), list(CELL))
              .select("theft_group", "period", *AXES, "first", "last"))
    components = connected_components(_links_between_groups(places, metres, span))

    groups = groups.join(components, F.col("theft_group") == F.col("node"), "left").withColumn(
        "series_id", F.coalesce("component", "theft_group"))
    series = (groups.groupBy("series_id").agg(F.min("least_event").alias("least"), F.max("last_event").alias("most"))
              .where("least < most").select("series_id"))
    return thefts.join(groups.join(series, "series_id", "left_semi").select(*CELL, "series_id"), list(CELL)).select(
        ROW_ID, "series_id")

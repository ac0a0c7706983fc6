"""How stations and their network changed over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The columns that the station analyses read; a change in one of them starts a new version.
TRACKED = ["fuel", "state", "city", "access", "ev_level2_ports", "open_date"]


def _changes(records: DataFrame, *keys: str) -> DataFrame:
    """The records that differ from the one before them within their keys; the first one stays."""
    before = F.lag("values").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return records.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("values"))).drop("before")


def station_versions(feed: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """(id, valid_from, valid_to, tracked columns): each station's successive versions.

    A version starts with the first row that differs from the row before it in a tracked column and ends where
    the next one starts; the last one has no end.  Values compare as stored, NULL equals NULL.  Rows without an id
    are left out.  Of rows that arrived together for one id, that with the greatest file name counts, then the greatest values.

    Unchanged rows go in two steps, first within each day of a station, then within the station.  A station that is
    delivered very often is thus spread over its days, and only its changes and one row a day meet in one task.
    """
    records = (feed.where(F.col("id").isNotNull())
               .groupBy("id", F.col("received_at").alias("valid_from"))
               .agg(F.max(F.struct("source_file", F.struct(*tracked).alias("values"))).alias("r"))
               .select("id", "valid_from", F.to_date("valid_from").alias("day"), "r.values"))
    versions = _changes(_changes(records, "id", "day"), "id")
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select("id", "valid_from", until.alias("valid_to"), "values.*")


def charging_growth(stations: DataFrame, code: str = "elec") -> DataFrame:
    """(state, year, stations_opened, ports_opened, stations_total, ports_total) of electric stations with an open date.

    Takes cleaned stations.  Every state has a row for each year from its first opening to the latest one of any
    state.  Stations are counted per state and year first, so the rest works on that small table.
    """
    year = F.substring("open_date", 7, 4).cast("int")
    opened = (stations.where((F.col("fuel") == code) & F.col("open_date").isNotNull())
              .groupBy("state", year.alias("opened"))
              .agg(F.count(F.lit(1)).alias("stations"), F.coalesce(F.sum("ev_level2_ports"), F.lit(0)).alias("ports")))
    years = Window.partitionBy("state").orderBy("opened")
    last = F.coalesce(F.lead("opened").over(years) - 1, opened.agg(F.max("opened")).scalar())
    held = opened.select("*", F.sum("stations").over(years).alias("stations_total"), F.sum("ports").over(years).alias("ports_total"),
                         last.alias("last"))
    new = lambda c: F.when(F.col("year") == F.col("opened"), F.col(c)).otherwise(0).cast("long").alias(f"{c}_opened")
    return (held.withColumn("year", F.explode(F.sequence("opened", "last")))
            .select("state", "year", new("stations"), new("ports"), "stations_total", "ports_total"))

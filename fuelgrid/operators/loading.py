"""Loading the station feed into the wide-column cell layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.text import normalize_code

def _cell_values() -> list[tuple[str, str, Column]]:
    """(family, qualifier, value) of each cell written per station."""
    return [
        ("fuel", "fuel_type_code", normalize_code(F.col("w.fuel"))),
        ("info", "state", normalize_code(F.col("w.state"))),
        ("access", "groups_with_access_code", F.col("w.access")),
        ("info", "station_name", F.col("w.station_name")),
        ("location", "latitude", F.when(~F.isnan("w.latitude"), F.col("w.latitude").cast("string"))),
        ("location", "longitude", F.when(~F.isnan("w.longitude"), F.col("w.longitude").cast("string"))),
    ]


TIE_BREAK = ["received_at", "source_file", "fuel", "state", "access", "station_name", "latitude", "longitude"]


def newest_records(feed: DataFrame) -> DataFrame:
    """The winning feed row per non-NULL id: latest ``received_at``, ties broken by
    ``source_file`` and then the record fields, NULL lowest.

    ``max`` over a struct is an ordinary aggregate, so each id is reduced
    map-side before the shuffle and a hot id costs one struct per task.
    """
    fields = F.struct(*[F.col(c) for c in TIE_BREAK])
    return (feed.filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max(fields).alias("w")))


def cells_from_feed(feed: DataFrame) -> DataFrame:
    """One cell per non-NULL field of each station's winning record.

    Fuel and state are stripped and lower-cased; coordinates are written as
    decimal text that parses back to the same double; a NaN writes no cell.
    ``version`` is the winner's arrival time in epoch microseconds, so a later
    load of a newer record supersedes older values while older versions stay
    readable.
    """
    winners = newest_records(feed)
    cells = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                               value.alias("value")) for fam, qual, value in _cell_values()])
    return (winners
            .select(F.col("id").cast("string").alias("row_key"),
                    F.unix_micros(F.col("w.received_at")).alias("version"),
                    F.inline(cells))
            .filter(F.col("value").isNotNull())
            .select("row_key", "family", "qualifier", "version", "value"))


def as_cell_table(cells: DataFrame) -> DataFrame:
    """Cells with their value as UTF-8 bytes, the stored layout of a cell table."""
    return cells.select("row_key", "family", "qualifier", "version",
                        F.encode("value", "UTF-8").alias("value"))

"""Station dimension operators: positions, distances, membership and joins.

The station list is a dimension: orders of magnitude smaller than the
readings.  Joins against it are planned by Spark from measured sizes: with
adaptive execution a side becomes a broadcast only when its size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join stays a
shuffle join whose hot partitions AQE splits.  ``bounded_broadcast`` makes
that bound explicit where a plan wants a broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from klimspark.functions import columns as C

# A dimension with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it is proven small: counts at most
    ``max_rows`` rows.  Larger inputs are returned unchanged and joined with a
    shuffle.  Meant for dimensions; the count is one cheap job."""
    return F.broadcast(df) if df.count() <= max_rows else df


def station_positions(stations: DataFrame) -> DataFrame:
    """One position per station number whose rows all carry the same non-null
    latitude and longitude; stations with a missing or conflicting coordinate
    are left out (see ``position_rejects``)."""
    return (
        _position_stats(stations)
        .where(F.col("_ok"))
        .select("station_id", F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))
    )


def position_rejects(stations: DataFrame) -> DataFrame:
    """Stations left out of ``station_positions`` with the reason and row count."""
    return (
        _position_stats(stations)
        .where(~F.col("_ok"))
        .select(
            "station_id",
            F.col("_rows").alias("n_rows"),
            F.when(F.col("_missing"), F.lit("missing coordinates"))
            .otherwise(F.lit("conflicting coordinates"))
            .alias("reason"),
        )
    )


def _position_stats(stations: DataFrame) -> DataFrame:
    g = stations.groupBy("station_id").agg(
        F.count("*").alias("_rows"),
        F.count("latitude").alias("_nlat"),
        F.count("longitude").alias("_nlon"),
        F.min("latitude").alias("_lat"),
        F.max("latitude").alias("_lat_hi"),
        F.min("longitude").alias("_lon"),
        F.max("longitude").alias("_lon_hi"),
    )
    missing = (F.col("_nlat") < F.col("_rows")) | (F.col("_nlon") < F.col("_rows"))
    same = (F.col("_lat") == F.col("_lat_hi")) & (F.col("_lon") == F.col("_lon_hi"))
    return g.withColumns({"_missing": missing, "_ok": ~missing & same})


def station_distances(stations: DataFrame, latitude: float, longitude: float,
                      radius_km: float = C.EARTH_RADIUS_KM) -> DataFrame:
    """Great-circle distance in km from every positioned station to a place."""
    pos = station_positions(stations)
    return pos.select(
        "station_id",
        "latitude",
        "longitude",
        C.haversine_km(F.lit(latitude), F.lit(longitude), "latitude", "longitude", radius_km).alias("distance_km"),
    )


def member_ids(members: DataFrame) -> DataFrame:
    """Distinct station numbers of a membership list (exact text)."""
    return members.select("station_id").distinct()


def restrict_to_stations(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Readings of member stations: a semi join, so a station listed twice
    never duplicates its readings, and Catalyst may push it below aggregates."""
    return readings.join(member_ids(members), "station_id", "left_semi")


def enrich_with_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join of readings to station name, height and position; a station
    listed twice yields its readings twice, unknown stations drop out."""
    dim = stations.select("station_id", "name", "height", "latitude", "longitude")
    return readings.join(dim, "station_id", "inner")


def attach_distance(readings: DataFrame, distances: DataFrame) -> DataFrame:
    """Readings of positioned stations with their station's ``distance_km``."""
    return readings.join(distances.select("station_id", "distance_km"), "station_id", "inner")


def dropped_by_station(readings: DataFrame, distances: DataFrame, known: DataFrame) -> DataFrame:
    """Readings without a distance, counted per station and reason."""
    kept = distances.select("station_id", F.lit(True).alias("_positioned"))
    seen = known.select("station_id").distinct().withColumn("_known", F.lit(True))
    return (
        readings.join(kept, "station_id", "left_anti")
        .groupBy("station_id")
        .agg(F.count("*").alias("n_dropped"))
        .join(seen, "station_id", "left")
        .select(
            "station_id",
            F.when(F.col("_known"), F.lit("no position")).otherwise(F.lit("unknown station")).alias("reason"),
            "n_dropped",
        )
    )


# ---------------------------------------------------------------------------
# Range join on distance.  The great-circle distance is at least R * |dlat|,
# so points within ``radius_km`` of each other lie in the same or adjacent
# latitude bands of width radius_km / (R * pi / 180).  Pairs are found with an
# equi-join on the band, then filtered on the exact distance.


def _km_per_degree(radius_km: float = C.EARTH_RADIUS_KM) -> float:
    return radius_km * math.pi / 180.0


def band_width_deg(reach_km: float) -> float:
    return max(reach_km / _km_per_degree(), 1e-6)


def pairs_within(probes: DataFrame, places: DataFrame, reach_km: float,
                 probe_lat: str = "latitude", probe_lon: str = "longitude",
                 place_lat: str = "p_latitude", place_lon: str = "p_longitude") -> DataFrame:
    """Pairs of probe rows and place rows at most ``reach_km`` apart, with the
    exact ``distance_km``; found by a banded equi-join, not a cross join."""
    width = band_width_deg(reach_km)
    left = probes.withColumn(
        "_band", F.explode(F.sequence(F.floor(F.col(probe_lat) / width) - 1, F.floor(F.col(probe_lat) / width) + 1))
    )
    right = places.withColumn("_band", F.floor(F.col(place_lat) / width))
    joined = left.join(right, "_band").drop("_band")
    return joined.withColumn(
        "distance_km", C.haversine_km(probe_lat, probe_lon, place_lat, place_lon)
    ).where(F.col("distance_km") <= F.lit(reach_km))


def nearest_stations(targets: DataFrame, positions: DataFrame, k: int = 5, band_deg: float = 2.0) -> DataFrame:
    """The ``k`` positioned stations nearest to each target, exactly.

    Pass 1 ranks the stations in the target's own and adjacent latitude bands
    and takes the k-th distance as a search radius; pass 2 revisits every band
    within that radius (all bands when pass 1 found fewer than ``k``, or none).  Only
    stations that can still be among the nearest are paired with a target.
    """
    places = positions.select(
        "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
        F.floor(F.col("latitude") / band_deg).alias("_band"),
    )
    tband = F.floor(F.col("latitude") / band_deg)
    base = targets.select("target_id", "latitude", "longitude", tband.alias("_tband"))

    def ranked(probes: DataFrame) -> DataFrame:
        pairs = probes.join(places, "_band").withColumn(
            "distance_km", C.haversine_km("latitude", "longitude", "s_lat", "s_lon")
        )
        w = Window.partitionBy("target_id").orderBy("distance_km", "station_id")
        return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    first = ranked(base.withColumn("_band", F.explode(F.sequence(F.col("_tband") - 1, F.col("_tband") + 1))))
    reach = first.groupBy("target_id").agg(
        F.when(F.count("*") >= k, F.max("distance_km")).alias("_reach")
    )
    lo_band, hi_band = math.floor(-90.0 / band_deg), math.floor(90.0 / band_deg)
    span = F.ceil(F.col("_reach") / F.lit(_km_per_degree() * band_deg)).cast("long")
    lo = F.when(F.col("_reach").isNull(), F.lit(lo_band)).otherwise(F.col("_tband") - span - 1)
    hi = F.when(F.col("_reach").isNull(), F.lit(hi_band)).otherwise(F.col("_tband") + span + 1)
    second = base.join(reach, "target_id", "left").withColumn("_band", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
    return ranked(second.drop("_reach")).select(
        "target_id", F.col("rank").cast("int").alias("rank"), "station_id", "distance_km"
    )

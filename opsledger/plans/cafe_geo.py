"""Cafe chain, spatial reports: nearest venues and venues per city district.

Distances are geodesic metres on the WGS84 ellipsoid. Districts are planar lon/lat
polygons whose ring 0 is the border and further rings are holes; a venue on any ring's
boundary belongs to no district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.operators.ranking import extremes_with_ties
from opsledger.operators.spatial import closest_pair, pairs_within, points_in_polygons


def _pair_columns() -> list:
    return [F.col("a_name").alias("name_1"), F.col("b_name").alias("name_2"),
            F.col("type"), F.col("distance")]


def _points(venues: DataFrame) -> DataFrame:
    return venues.select("venue_id", "name", "type", "lon", "lat")


def closest_venue_pair(venues: DataFrame) -> DataFrame:
    """The two different venues of one type that are closest to each other."""
    return closest_pair(_points(venues), ["type"], "venue_id").select(*_pair_columns())


def venue_pairs_within_distance(venues: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Every unordered pair of same-type venues within `radius_m` metres."""
    return pairs_within(_points(venues), radius_m, ["type"], "venue_id").select(*_pair_columns())


def venue_district_matches(venues: DataFrame, districts: DataFrame) -> DataFrame:
    """(venue_id, district_name) for venues strictly inside a district."""
    return points_in_polygons(_points(venues), districts.select("district_name", "district_geom"),
                              "district_geom").select("venue_id", "district_name")


def venue_districts(venues: DataFrame, districts: DataFrame) -> DataFrame:
    """Each venue with the district that strictly contains it (NULL when none does)."""
    matches = venue_district_matches(venues, districts)
    return venues.join(matches, "venue_id", "left").select("name", "type", "district_name")


def district_venue_extremes(venues: DataFrame, districts: DataFrame, include_empty: bool = False) -> DataFrame:
    """Districts with the most and the fewest venues; ties kept.

    As in the original report, only districts holding a venue take part, so an empty
    district is never the minimum; `include_empty=True` counts them with 0.
    """
    counts = venue_district_matches(venues, districts).groupBy("district_name") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    if include_empty:
        counts = districts.select("district_name").join(counts, "district_name", "left") \
            .select("district_name", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"))
    return extremes_with_ties(counts, "cnt", which="both").orderBy(F.desc("cnt"), "district_name")

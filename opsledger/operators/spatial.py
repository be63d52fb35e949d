"""Spatial joins without a quadratic product.

* `pairs_within` finds every pair of points within a geodesic radius: points are bucketed
  into cubes of side r over Earth-centred coordinates. A chord is never longer than the
  geodesic, so both points of a pair within r lie in the same or adjacent cubes. One side
  is copied to its own cube and the 13 cubes of the half shell (so each pair of cubes
  meets once) and joined on the cube key.
* `closest_pair` first looks for points sharing a location, then searches cube sizes
  until the candidate count stays within a budget and the closest candidate is provably
  the closest pair. Only a handful of one-row aggregates reach the driver.
* `points_in_polygons` covers each polygon with square cells that are split where its border runs,
  joins points on their cells, and runs the exact planar test only in cells on a border.

Exact distances (Vincenty, in a pandas UDF) are computed only for candidates that pass a
JVM-side filter with a safety margin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.geo import ecef, geodesic_distance, local_distance, strictly_within
from opsledger.operators.rows import computed_once

# Relative and absolute margins between the JVM distance estimate and the exact distance.
_REL_MARGIN = 1e-3
_ABS_MARGIN = 0.5

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
# The cube itself and the 13 neighbours "after" it: every pair of distinct adjacent cubes
# appears exactly once as (cube, cube + offset).
_HALF_SHELL = [o for o in _OFFSETS if o >= (0, 0, 0)]


def _with_cells(points: DataFrame, cell: float) -> DataFrame:
    x, y, z = ecef("lon", "lat")
    return points.select("*", F.floor(x / cell).alias("_cx"), F.floor(y / cell).alias("_cy"),
                         F.floor(z / cell).alias("_cz"))


def _neighbour_copies(cells: DataFrame, offsets: list[tuple[int, int, int]] = _OFFSETS) -> DataFrame:
    """Each row copied to the cubes at the given offsets (with `_same` true for offset 0)."""
    arr = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in offsets])
    return (cells.select("*", F.explode(arr).alias("_o"))
            .withColumn("_cx", F.col("_cx") + F.col("_o")[0])
            .withColumn("_cy", F.col("_cy") + F.col("_o")[1])
            .withColumn("_cz", F.col("_cz") + F.col("_o")[2])
            .withColumn("_same", (F.col("_o")[0] == 0) & (F.col("_o")[1] == 0) & (F.col("_o")[2] == 0))
            .drop("_o"))


def _candidates(points: DataFrame, cell: float, group: list[str], id_col: str) -> DataFrame:
    """Each unordered pair of equal group in the same or adjacent cubes, once.

    One side is copied to its own cube and the 13 cubes of the half shell, so a pair in
    different cubes meets once; a pair in one cube is kept in id order.
    """
    cells = _with_cells(points, cell)
    keys = group + ["_cx", "_cy", "_cz"]
    a = cells.select(*[F.col(c).alias(f"a_{c}") if c not in keys else F.col(c) for c in cells.columns])
    b = _neighbour_copies(cells, _HALF_SHELL)
    b = b.select(*[F.col(c).alias(f"b_{c}") if c not in keys + ["_same"] else F.col(c) for c in b.columns])
    pairs = a.join(b, keys).filter(~F.col("_same") | (F.col(f"a_{id_col}") < F.col(f"b_{id_col}"))).drop("_same")
    return pairs.withColumn("_approx", local_distance("a_lon", "a_lat", "b_lon", "b_lat"))


def pairs_within(points: DataFrame, radius_m: float, group: list[str], id_col: str) -> DataFrame:
    """Unordered pairs of different points (equal `group` values) within `radius_m` metres.

    `points` needs `id_col`, `lon`, `lat` and the group columns; the result has every point
    column prefixed with `a_` and `b_` plus `distance` (metres, WGS84 geodesic).
    """
    cell = max(float(radius_m), 1.0)
    cand = _candidates(points, cell, group, id_col)
    near = cand.filter(F.col("_approx") <= radius_m * (1 + _REL_MARGIN) + _ABS_MARGIN)
    exact = near.withColumn("distance", geodesic_distance("a_lon", "a_lat", "b_lon", "b_lat"))
    return exact.filter(F.col("distance") <= radius_m).drop("_approx", "_cx", "_cy", "_cz")


def closest_pair(points: DataFrame, group: list[str], id_col: str, budget_per_point: int = 64) -> DataFrame:
    """The closest pair of different points with equal `group` values (one row, or none).

    Result columns as in `pairs_within`.
    """
    points = points.persist()
    try:
        return _closest_pair(points, group, id_col, budget_per_point)
    finally:
        points.unpersist()


def _closest_pair(points: DataFrame, group: list[str], id_col: str, budget_per_point: int) -> DataFrame:
    spark = points.sparkSession
    cols = points.columns
    # 1. Points sharing a location: distance 0, found with one aggregate.
    same = (points.groupBy(*group, "lon", "lat")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min_by(F.struct(*cols), F.col(id_col)).alias("_a"),
                 F.max_by(F.struct(*cols), F.col(id_col)).alias("_b"))
            .filter("_n > 1").limit(1).collect())
    if same:
        row = same[0]
        others = [c for c in cols if c not in group]
        data = [tuple(row[g] for g in group) + tuple(row["_a"][c] for c in others)
                + tuple(row["_b"][c] for c in others) + (0.0,)]
        schema = points.select(*group, *[F.col(c).alias(f"a_{c}") for c in others],
                               *[F.col(c).alias(f"b_{c}") for c in others],
                               F.lit(0.0).alias("distance")).schema
        return spark.createDataFrame(data, schema)

    # 2. Search the cube size: small enough to bound candidates, large enough that the best
    #    candidate is closer than one cube side (then no closer pair can be missed).
    x, y, z = ecef("lon", "lat")
    stats = points.agg(F.count(F.lit(1)).alias("n"),
                       *[F.min(c).alias(f"lo{i}") for i, c in enumerate((x, y, z))],
                       *[F.max(c).alias(f"hi{i}") for i, c in enumerate((x, y, z))]).first()
    n = stats["n"]
    if n < 2:
        return _no_pairs(points, group, id_col)
    extent = max(stats[f"hi{i}"] - stats[f"lo{i}"] for i in range(3)) or 1.0
    cell = max(extent / math.sqrt(n), 1e-3)
    budget = budget_per_point * n + 10_000
    too_small = 0.0  # largest cube side proven to miss the closest pair
    for _ in range(200):
        cells = _with_cells(points, cell)
        occupancy = cells.groupBy(*group, "_cx", "_cy", "_cz").agg(F.count(F.lit(1)).alias("_n"))
        around = _neighbour_copies(occupancy).groupBy(*group, "_cx", "_cy", "_cz") \
            .agg(F.sum("_n").alias("_near"))
        load = occupancy.join(around, group + ["_cx", "_cy", "_cz"]) \
            .agg(F.sum(F.col("_n") * F.col("_near")).alias("pairs")).first()["pairs"] or 0
        # A side whose half is too small holds few points of a group: they lie further apart than that half.
        if load > budget and cell / 2 > too_small:
            cell /= 2
            continue
        cand = _candidates(points, cell, group, id_col).persist()
        best = cand.agg(F.min("_approx").alias("m")).first()["m"]
        if best is None or best > cell * (1 - 2 * _REL_MARGIN) - _ABS_MARGIN:
            cand.unpersist()
            if best is None and cell > 2 * extent:
                # Every pair of a group shares or neighbours a cube: no group has two points.
                return _no_pairs(points, group, id_col)
            too_small = max(too_small, cell)
            cell *= 4 if best is None else 2
            continue
        near = cand.filter(F.col("_approx") <= best * (1 + _REL_MARGIN) + _ABS_MARGIN)
        exact = near.withColumn("distance", geodesic_distance("a_lon", "a_lat", "b_lon", "b_lat"))
        result = exact.orderBy("distance", f"a_{id_col}", f"b_{id_col}").limit(1) \
            .drop("_approx", "_cx", "_cy", "_cz")
        rows = result.collect()
        cand.unpersist()
        return spark.createDataFrame(rows, result.schema)
    raise RuntimeError("closest pair search did not settle on a cube size")


def _no_pairs(points: DataFrame, group: list[str], id_col: str) -> DataFrame:
    return (_candidates(points, 1.0, group, id_col).limit(0).withColumn("distance", F.lit(0.0))
            .drop("_approx", "_cx", "_cy", "_cz"))


# A segment of ring r touches the closed cell: their bounding boxes meet, and the cell's corners don't all lie
# on one side of it. The cell is taken a little larger, so that rounding never hides a touch.
_RING_MEETS_CELL = """exists(sequence(1, size(ring) - 1), i ->
    least(ring[i - 1].lon, ring[i].lon) <= _x1 AND greatest(ring[i - 1].lon, ring[i].lon) >= _x0
    AND least(ring[i - 1].lat, ring[i].lat) <= _y1 AND greatest(ring[i - 1].lat, ring[i].lat) >= _y0
    AND abs(aggregate(array(array(_x0, _y0), array(_x0, _y1), array(_x1, _y0), array(_x1, _y1)), 0, (n, c) -> n + int(sign(
        (ring[i].lon - ring[i - 1].lon) * (c[1] - ring[i - 1].lat) - (ring[i].lat - ring[i - 1].lat) * (c[0] - ring[i - 1].lon))))) < 4)"""


def _cell_level(geom_col: str) -> Column:
    """The smallest power of two, in degrees, that is as wide as the polygon."""
    points = F.flatten(F.col(geom_col))
    xs, ys = F.transform(points, lambda p: p["lon"]), F.transform(points, lambda p: p["lat"])
    side = F.greatest(F.array_max(xs) - F.array_min(xs), F.array_max(ys) - F.array_min(ys), F.lit(1e-9))
    return F.ceil(F.log2(side)).cast("int")


def polygon_cells(polygons: DataFrame, geom_col: str, depth: int = 2) -> DataFrame:
    """Each polygon repeated for the cells (_level, _gx, _gy) that cover it, with `_inside`.

    A cell of level n is 2^n degrees wide. Up to four cells as large as the polygon are split where a border runs,
    `depth` times (more spare more exact tests, which pays for borders of many corners), and those outside are dropped. So a polygon has a number of cells that depends on its shape
    and not on its size. No border touches the cells with `_inside`; they lie in the polygon as a whole.
    """
    points = F.flatten(F.col(geom_col))
    xs, ys = F.transform(points, lambda p: p["lon"]), F.transform(points, lambda p: p["lat"])
    touched = lambda values: F.sequence(F.floor(F.array_min(values) / F.pow(F.lit(2.0), F.col("_level"))),
                                        F.floor(F.array_max(values) / F.pow(F.lit(2.0), F.col("_level"))))
    cells = polygons.select("*", _cell_level(geom_col).alias("_level"), F.lit(False).alias("_inside"))
    cells = cells.select("*", F.explode(touched(xs)).alias("_gx")).select("*", F.explode(touched(ys)).alias("_gy"))
    for step in range(depth + 1):
        width = F.pow(F.lit(2.0), F.col("_level"))
        corner = lambda g, far: (F.col(g) + far + (2 * far - 1) * 1e-9) * width
        placed = cells.select("*", corner("_gx", 0).alias("_x0"), corner("_gx", 1).alias("_x1"), corner("_gy", 0).alias("_y0"),
                              corner("_gy", 1).alias("_y1"), ((F.col("_gx") + 0.5) * width).alias("_mx"), ((F.col("_gy") + 0.5) * width).alias("_my"))
        on_border = ~F.col("_inside") & F.expr(f"exists({geom_col}, ring -> {_RING_MEETS_CELL})")
        inside = F.col("_inside") | (~F.col("_border") & strictly_within(geom_col, "_mx", "_my"))
        judged = placed.select(*cells.columns, "_mx", "_my", computed_once(on_border).alias("_border")) \
            .select(*polygons.columns, "_level", "_gx", "_gy", "_border", computed_once(inside).alias("_inside")) \
            .filter("_border or _inside")
        if step == depth:
            return judged.drop("_border")
        cell = lambda split, i, j: F.struct((F.col("_level") - split).alias("level"), (F.col("_gx") * (1 + split) + i).alias("gx"),
                                            (F.col("_gy") * (1 + split) + j).alias("gy"))
        parts = F.when(F.col("_border"), F.array(*[cell(1, i, j) for i in (0, 1) for j in (0, 1)])).otherwise(F.array(cell(0, 0, 0)))
        cells = judged.select(*polygons.columns, "_inside", F.explode(parts).alias("_cell")).select(
            *polygons.columns, "_inside", F.col("_cell.level").alias("_level"), F.col("_cell.gx").alias("_gx"), F.col("_cell.gy").alias("_gy"))


def points_in_polygons(points: DataFrame, polygons: DataFrame, geom_col: str,
                       x: str = "lon", y: str = "lat", depth: int = 2) -> DataFrame:
    """Pairs (point, polygon) where the point lies strictly inside the polygon (planar).

    See `polygon_cells` for `depth`. A point meets the polygons of its own cells only, one for each cell size in use.
    """
    cells = polygon_cells(polygons, geom_col, depth)
    largest = [row[0] for row in polygons.select(_cell_level(geom_col)).distinct().collect()]  # a few dozen at most
    levels = sorted({n - step for n in largest if n is not None for step in range(depth + 1)})
    at = F.array(*[F.struct(F.lit(n).alias("_level"), F.floor(F.col(x) / 2.0 ** n).alias("_gx"), F.floor(F.col(y) / 2.0 ** n).alias("_gy"))
                   for n in levels]) if levels else F.expr("cast(array() as array<struct<_level: int, _gx: bigint, _gy: bigint>>)")
    keyed = points.select("*", F.explode(at).alias("_at")).select(*points.columns, "_at.*")
    joined = keyed.join(cells, ["_level", "_gx", "_gy"]).filter(F.col("_inside") | strictly_within(geom_col, x, y))
    return joined.drop("_level", "_gx", "_gy", "_inside")

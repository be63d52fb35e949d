"""Spatial jobs against brute force. Points and district shapes are made up for the test."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from opsledger.functions.geo import vincenty_inverse
from opsledger.operators.spatial import closest_pair, pairs_within, points_in_polygons, polygon_cells
from opsledger.plans import cafe_geo


def test_vincenty_matches_published_example():
    # Flinders Peak to Buninyong, the worked example of Vincenty's method: 54,972.271 m.
    lat1 = -(37 + 57 / 60 + 3.72030 / 3600)
    lon1 = 144 + 25 / 60 + 29.52440 / 3600
    lat2 = -(37 + 39 / 60 + 10.15610 / 3600)
    lon2 = 143 + 55 / 60 + 35.38390 / 3600
    assert vincenty_inverse([lon1], [lat1], [lon2], [lat2])[0] == pytest.approx(54972.271, abs=1e-3)
    assert vincenty_inverse([37.5], [55.7], [37.5], [55.7])[0] == 0.0


def _points(spark, n, seed, spread=0.02):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((f"p{i:03d}", f"name{i:03d}", rnd.choice(["bar", "cafe"]),
                     37.6 + rnd.uniform(-spread, spread), 55.75 + rnd.uniform(-spread, spread)))
    # Two venues on one spot, of the same type, and one of another type there too.
    rows += [("q1", "same1", "bar", 37.61, 55.76), ("q2", "same2", "bar", 37.61, 55.76),
             ("q3", "same3", "cafe", 37.61, 55.76)]
    return rows, spark.createDataFrame(rows, "venue_id string, name string, type string, lon double, lat double")


def _brute_pairs(rows, radius):
    out = {}
    for a, b in itertools.combinations(rows, 2):
        if a[2] != b[2]:
            continue
        d = vincenty_inverse([a[3]], [a[4]], [b[3]], [b[4]])[0]
        if d <= radius:
            out[tuple(sorted((a[0], b[0])))] = d
    return out


@pytest.mark.parametrize("radius", [150.0, 600.0])
def test_pairs_within_equals_brute_force(spark, radius):
    rows, df = _points(spark, 120, seed=7)
    got = {tuple(sorted((r.a_venue_id, r.b_venue_id))): r.distance
           for r in pairs_within(df, radius, ["type"], "venue_id").collect()}
    expected = _brute_pairs(rows, radius)
    assert set(got) == set(expected)
    for key, dist in expected.items():
        assert got[key] == pytest.approx(dist, abs=1e-6)


def test_closest_pair_same_point_gives_zero(spark):
    _, df = _points(spark, 60, seed=3)
    result = closest_pair(df, ["type"], "venue_id")
    row = result.first()
    assert row.distance == 0.0 and {row.a_name, row.b_name} == {"same1", "same2"} and row.type == "bar"
    assert set(result.columns) == set(pairs_within(df, 1.0, ["type"], "venue_id").columns)


def test_closest_pair_equals_brute_force(spark):
    rows, df = _points(spark, 150, seed=11, spread=0.3)
    rows = [r for r in rows if not r[0].startswith("q")]
    df = df.filter(~df.venue_id.startswith("q"))
    best = min((vincenty_inverse([a[3]], [a[4]], [b[3]], [b[4]])[0], a, b)
               for a, b in itertools.combinations(rows, 2) if a[2] == b[2])
    row = closest_pair(df, ["type"], "venue_id").first()
    assert row.distance == pytest.approx(best[0], abs=1e-6)


SQUARE = [[{"lon": 0.0, "lat": 0.0}, {"lon": 2.0, "lat": 0.0}, {"lon": 2.0, "lat": 2.0},
           {"lon": 0.0, "lat": 2.0}, {"lon": 0.0, "lat": 0.0}]]
HOLE = [{"lon": 0.5, "lat": 0.5}, {"lon": 1.0, "lat": 0.5}, {"lon": 1.0, "lat": 1.0},
        {"lon": 0.5, "lat": 1.0}, {"lon": 0.5, "lat": 0.5}]


@pytest.mark.parametrize("depth", [0, 1, 4])
def test_point_in_polygon_borders_and_holes(spark, depth):
    polys = spark.createDataFrame([("Ring", SQUARE + [HOLE]), ("Park", [HOLE]),
                                   ("East", [[{"lon": 2.0, "lat": 0.0}, {"lon": 4.0, "lat": 0.0},
                                              {"lon": 3.0, "lat": 2.0}, {"lon": 2.0, "lat": 0.0}]])],
                                  "district_name string, district_geom array<array<struct<lon:double,lat:double>>>")
    pts = spark.createDataFrame([
        ("inside", 1.5, 1.5), ("in_hole", 0.75, 0.75), ("hole_edge", 1.0, 0.75), ("outer_edge", 0.0, 1.0),
        ("corner", 2.0, 2.0), ("shared_edge", 2.0, 0.5), ("outside", 5.0, 5.0), ("triangle", 3.0, 1.0),
        ("slanted_edge", 3.5, 1.0)], "venue_id string, lon double, lat double")
    got = {(r.venue_id, r.district_name) for r in points_in_polygons(pts, polys, "district_geom", depth=depth).collect()}
    assert got == {("inside", "Ring"), ("in_hole", "Park"), ("triangle", "East")}


def test_district_extremes_keep_ties(spark):
    polys = spark.createDataFrame([("A", SQUARE), ("B", [[{"lon": 10.0 + p["lon"], "lat": p["lat"]} for p in SQUARE[0]]]),
                                   ("C", [[{"lon": 20.0 + p["lon"], "lat": p["lat"]} for p in SQUARE[0]]])],
                                  "district_name string, district_geom array<array<struct<lon:double,lat:double>>>")
    venues = spark.createDataFrame([("v1", "a1", "bar", 1.0, 1.0), ("v2", "a2", "bar", 1.2, 1.0),
                                    ("v3", "b1", "bar", 11.0, 1.0), ("v4", "c1", "bar", 21.0, 1.0)],
                                   "venue_id string, name string, type string, lon double, lat double")
    got = {(r.district_name, r.cnt) for r in cafe_geo.district_venue_extremes(venues, polys).collect()}
    assert got == {("A", 2), ("B", 1), ("C", 1)}


def _even_odd(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_ring(ring, x, y):
    return any((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0
               and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
               for (x1, y1), (x2, y2) in zip(ring, ring[1:]))


def test_polygons_of_all_sizes_equal_brute_force(spark):
    """Stars with many corners from a hundredth of a degree to half the globe, and a crowd of points in one place."""
    draw = random.Random(4)
    shapes = []
    for i in range(12):
        size, x0, y0 = 0.005 * 2.5 ** i, draw.uniform(-1, 1), draw.uniform(-1, 1)
        ring = [(x0 + size * r * math.cos(a / 5 * math.pi), y0 + size * r * math.sin(a / 5 * math.pi)) for a, r in
                ((a, draw.uniform(0.3, 1)) for a in range(10))]
        shapes.append((f"s{i}", [ring + ring[:1]]))
    spots = [(f"p{i}", draw.gauss(0, 10 ** draw.uniform(-3, 2)), draw.gauss(0, 10 ** draw.uniform(-3, 1.5))) for i in range(1500)]
    spots += [(f"q{i}", 0.01 + i * 1e-7, 0.02) for i in range(500)]
    polygons = spark.createDataFrame([(n, [[{"lon": x, "lat": y} for x, y in r] for r in rings]) for n, rings in shapes],
                                     "name string, geom array<array<struct<lon:double,lat:double>>>")
    points = spark.createDataFrame(spots, "id string, lon double, lat double")
    got = [(r.id, r.name) for r in points_in_polygons(points, polygons, "geom").collect()]
    assert sorted(got) == sorted((p, n) for p, x, y in spots for n, (ring,) in shapes if _even_odd(ring, x, y) and not _on_ring(ring, x, y))
    cells = polygon_cells(polygons, "geom", depth=4).groupBy("name").count().collect()
    assert len(cells) == 12 and max(r["count"] for r in cells) < 400


def test_spatial_jobs_on_real_venues_equal_brute_force(spark, data_dir):
    from opsledger.jobs import cafes as cafe_jobs
    from opsledger.sources.tables import Inputs

    root = str(data_dir / "sf0.1")
    inp = Inputs(spark, root)
    from opsledger.plans import cafes as cafe_plans
    venues = [r.asDict() for r in cafe_plans.venue_dimension(inp.cafe_reports, inp.cafe_menus).collect()]

    pairs = []
    for a, b in itertools.combinations(venues, 2):
        if a["type"] == b["type"]:
            pairs.append((vincenty_inverse([a["lon"]], [a["lat"]], [b["lon"]], [b["lat"]])[0], a["name"], b["name"]))
    within = {frozenset((x, y)) for d, x, y in pairs if d <= 200.0}
    got = {frozenset((r.name_1, r.name_2)) for r in cafe_jobs.venue_pairs_within_distance(spark, root).collect()}
    assert got == within
    closest = cafe_jobs.closest_venue_pair(spark, root).first()
    assert closest.distance == pytest.approx(min(pairs)[0], abs=1e-6)

    districts = [(r.district_name, [[(p.lon, p.lat) for p in ring] for ring in r.district_geom])
                 for r in inp.districts.collect()]
    expected = {}
    for v in venues:
        x, y = v["lon"], v["lat"]
        hit = None
        for name, rings in districts:
            if any(_on_ring(ring, x, y) for ring in rings):
                continue
            if _even_odd(rings[0], x, y) and not any(_even_odd(h, x, y) for h in rings[1:]):
                hit = name
        expected[v["name"]] = hit
    got = {r.name: r.district_name for r in cafe_jobs.venue_districts(spark, root).collect()}
    assert got == expected

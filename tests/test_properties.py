"""Property tests with generated inputs."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.functions.wkt import geojson_geometry, geometry_type, ring_count, wkt_coordinates
from meterline.operators.calendar import month_keys, week_keys

point = st.tuples(st.floats(-180, 180, allow_nan=False).map(lambda x: round(x, 6)),
                  st.floats(-90, 90, allow_nan=False).map(lambda x: round(x, 6)))
ring = st.lists(point, min_size=3, max_size=6).map(lambda pts: pts + [pts[0]])
polygon = st.lists(ring, min_size=1, max_size=3)
shape = st.one_of(polygon.map(lambda p: ("POLYGON", [p])),
                  st.lists(polygon, min_size=1, max_size=3).map(lambda ps: ("MULTIPOLYGON", ps)))


def fmt(x):
    return repr(float(x))


def to_wkt(kind, polys):
    rings = lambda p: "(" + ", ".join("(" + ", ".join(f"{fmt(x)} {fmt(y)}" for x, y in r) + ")" for r in p) + ")"
    if kind == "POLYGON":
        return "POLYGON " + rings(polys[0])
    return "MULTIPOLYGON (" + ", ".join(rings(p) for p in polys) + ")"


@settings(max_examples=5, deadline=None)
@given(st.lists(shape, min_size=1, max_size=20))
def test_wkt_parses_and_survives_geojson(spark, shapes):
    rows = [(i, to_wkt(k, p)) for i, (k, p) in enumerate(shapes)]
    df = spark.createDataFrame(rows, "i int, wkt string").withColumn("c", wkt_coordinates(F.col("wkt")))
    df = df.withColumn("t", geometry_type(F.col("wkt"), F.col("c")))
    out = {r.i: r for r in df.select("i", "c", "t", ring_count(F.col("c")).alias("n"),
                                     geojson_geometry(F.col("t"), F.col("c")).alias("g")).collect()}
    for i, (kind, polys) in enumerate(shapes):
        want = [[[list(map(float, pt)) for pt in r] for r in p] for p in polys]
        r = out[i]
        assert r.c == want
        assert r.t == ("Polygon" if kind == "POLYGON" else "MultiPolygon")
        assert r.n == sum(len(p) for p in polys)
        g = json.loads(r.g)
        assert g["type"] == r.t
        assert g["coordinates"] == (want[0] if kind == "POLYGON" else want)


@given(st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), st.integers(0, 200), st.integers(0, 6))
def test_week_keys_are_whole_weeks(start, days, first_day):
    end = start + dt.timedelta(days=days)
    keys = [dt.date.fromisoformat(k) for k in week_keys(start, end, first_day)]
    brute = []
    d = start
    while d + dt.timedelta(days=7) <= end:
        if (d.weekday() + 1) % 7 == first_day:
            brute.append(d)
        d += dt.timedelta(days=1)
    assert keys == brute


@given(st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), st.integers(0, 400))
def test_month_keys_are_whole_months(start, days):
    end = start + dt.timedelta(days=days)
    keys = month_keys(start, end)
    for k in keys:
        m = dt.date.fromisoformat(k)
        nxt = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
        assert m.day == 1 and m >= start and nxt <= end
    assert len(keys) == len(set(keys))

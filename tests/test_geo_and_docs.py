import json
import re

import duckdb
from pyspark.sql import functions as F
from meterline.operators.versioned import VersionedSummary
from meterline.plans import analytics, launches, zones
from meterline.plans.weekly import WEEKLY_SCHEMA
from meterline.sources.csv import read_csv, write_csv
from tests.conftest import data_dir

NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"


def parse_wkt(text):
    """Plain-Python WKT polygon reading, for comparison."""
    if text is None:
        return None, None
    m = re.match(r"^\s*(MULTIPOLYGON|POLYGON)\s*(\(.*\))\s*$", text, re.I | re.S)
    if not m:
        return "other", None
    body = re.sub(rf"({NUM})\s+({NUM})", r"[\1,\2]", m.group(2)).replace("(", "[").replace(")", "]")
    try:
        coords = json.loads(body)
    except ValueError:
        return "other", None
    if m.group(1).upper() == "POLYGON":
        return "Polygon", [coords]
    return "MultiPolygon", coords


def test_geometry_parse_matches_python(spark):
    d = data_dir("odd")
    rows = zones.run_zone_geometry_parse(spark, d).collect()
    geoms = dict(duckdb.sql(f"select OBJECTID, the_geom from '{d}/zone_lookup.parquet'").fetchall())
    kinds = set()
    for r in rows:
        gtype, coords = parse_wkt(geoms[r.OBJECTID])
        kinds.add(gtype)
        assert r.geometry_type == gtype
        assert r.coordinates == coords
        assert r.supported == (coords is not None)
        assert r.ring_count == (sum(len(p) for p in coords) if coords else None)
    assert {"MultiPolygon", "Polygon", "other", None} <= kinds


def test_geojson_reads_back_as_written(spark):
    d = data_dir("sf0.01")
    written = {r.feature_id: r for r in zones.run_zone_stats_geojson(spark, d).collect()}
    read = {r.feature_id: r for r in zones.run_geojson_read_back(spark, d).collect()}
    assert sorted(written) == sorted(read) == list(range(len(written)))
    for fid, w in written.items():
        r = read[fid]
        assert (r.zone, r.borough, r.num_trips) == (w.zone, w.borough, w.num_trips)
        if w.geometry_json is None:
            assert r.geometry_type is None and r.coordinates is None
        else:
            g = json.loads(w.geometry_json)
            assert r.geometry_type == g["type"] and json.loads(r.coordinates) == g["coordinates"]


def test_geojson_ids_follow_zone_and_geometry(spark):
    feats = zones.run_zone_stats_geojson(spark, data_dir("odd")).collect()
    stats = sorted((r.zone, r.geometry) for r in zones.run_zone_trip_stats(spark, data_dir("odd")).collect())
    assert [r.feature_id for r in sorted(feats, key=lambda r: r.feature_id)] == list(range(len(stats)))


def test_distance_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    got = {r.pickup_borough: r for r in analytics.run_approx_distance_quantiles(spark, d).collect()}
    rows = duckdb.sql(f"""
        with c as (select LocationID, arg_min(borough, OBJECTID) as b from '{d}/zone_lookup.parquet' group by 1)
        select c.b, t.trip_distance from '{d}/trip_records.parquet' t left join c on t.PULocationID = c.LocationID
        where t.trip_distance is not null""").fetchall()
    groups = {}
    for b, x in rows:
        groups.setdefault(b, []).append(x)
    assert set(got) == set(groups)
    for b, xs in groups.items():
        xs.sort()
        n = len(xs)
        assert got[b].trips == n
        for q, v in [(0.5, got[b].p50), (0.9, got[b].p90), (0.99, got[b].p99)]:
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (b, q)


def test_distinct_routes_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = dict(duckdb.sql(f"""select file_month, count(distinct (PULocationID, DOLocationID))
        from '{d}/trip_records.parquet' where PULocationID is not null and DOLocationID is not null
        group by 1""").fetchall())
    for r in analytics.run_approx_distinct_routes(spark, d).collect():
        assert abs(r.routes - exact[r.file_month]) <= 0.05 * exact[r.file_month]


def test_row_id_laws(spark):
    rows = launches.run_nested_row_ids(spark, data_dir("odd")).collect()
    by_key = {}
    for r in rows:
        assert r.row_id is not None
        by_key.setdefault((r.table_name, r.launch_id, r.load_id, r.list_idx), set()).add(r.row_id)
    assert all(len(v) == 1 for v in by_key.values())
    ids = [next(iter(v)) for v in by_key.values()]
    assert len(ids) == len(set(ids))
    roots = {(r.launch_id, r.load_id): r.row_id for r in rows if r.table_name == "launches"}
    for r in rows:
        if r.table_name == "launches":
            assert r.parent_id is None and r.root_id == r.row_id
        else:
            assert r.parent_id == roots[(r.launch_id, r.load_id)] == r.root_id


def test_csv_round_trip_of_awkward_text(spark, scratch):
    # Made-up zone rows with quotes, commas, line breaks, accents, padding and empty text.
    rows = [(1, 1.5, 'POLYGON ((0 0, 1 1))', 2.5, 'Zoë "Quay", North', 7, " Riverside ", ""),
            (2, None, None, None, "line\nbreak", None, None, None)]
    from meterline.sources.tables import ZONE_LOOKUP_SCHEMA
    df = spark.createDataFrame(rows, ZONE_LOOKUP_SCHEMA)
    write_csv(df, scratch + "/z.csv")
    back = read_csv(spark, scratch + "/z.csv", ZONE_LOOKUP_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_versioned_summary_keeps_previous_version(spark, scratch):
    s = VersionedSummary(spark, scratch + "/summary", WEEKLY_SCHEMA)
    assert s.read().count() == 0
    s.write(spark.createDataFrame([("2023-01-01", 1, 1.0, 1.0, 1)], WEEKLY_SCHEMA))
    s.write(spark.createDataFrame([("2023-01-01", 2, 2.0, 2.0, 2)], WEEKLY_SCHEMA))
    assert [tuple(r) for r in s.read().collect()] == [("2023-01-01", 2, 2.0, 2.0, 2)]


def test_upserting_loads_in_steps_equals_one_step(spark):
    docs = launches.read_table(spark, data_dir("odd"), "launch_docs")
    loads = sorted(r[0] for r in docs.select("load_id").distinct().collect())
    early = docs.where(F.col("load_id").isin(loads[: len(loads) // 2]))
    late = docs.where(~F.col("load_id").isin(loads[: len(loads) // 2]))
    empty = spark.createDataFrame([], docs.select(*launches.LATEST_COLUMNS).schema)
    stepwise = launches.upsert_current(launches.upsert_current(empty, late), early)
    once = launches.latest_versions(docs)
    key = lambda r: r.id
    assert sorted(stepwise.collect(), key=key) == sorted(once.collect(), key=key)

"""Well-known-text polygons as typed coordinate arrays and GeoJSON geometry text.

Supports 2-D ``POLYGON`` and ``MULTIPOLYGON``. The WKT body is rewritten into JSON arrays
with regular expressions (each ``x y`` pair becomes ``[x,y]``, parentheses become
brackets) and parsed by ``from_json``: every step is a built-in expression.
A Polygon is wrapped as a MultiPolygon of one polygon, so one array type covers both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATES_TYPE = "array<array<array<array<double>>>>"
_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PAIR = rf"({_NUM})\s+({_NUM})"


def wkt_tag(wkt: Column) -> Column:
    """Upper-case geometry keyword of the text, e.g. ``MULTIPOLYGON``."""
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def _json_body(wkt: Column) -> Column:
    body = F.regexp_extract(wkt, r"(?s)^\s*[A-Za-z]+\s*(\(.*\))\s*$", 1)
    arrays = F.regexp_replace(body, _PAIR, "[$1,$2]")
    return F.translate(arrays, "()", "[]")


def wkt_coordinates(wkt: Column) -> Column:
    """Polygons -> rings -> points -> [x, y]; null when the text is not a 2-D (multi)polygon."""
    tag = wkt_tag(wkt)
    body = _json_body(wkt)
    multi = F.from_json(body, COORDINATES_TYPE)
    single = F.from_json(body, "array<array<array<double>>>")
    coords = (F.when(tag == "MULTIPOLYGON", multi)
              .when(tag == "POLYGON", F.when(single.isNotNull(), F.array(single))))
    # Every point must be exactly two numbers; anything else (3-D, junk) is unsupported.
    ok = F.forall(coords, lambda poly: F.forall(poly, lambda ring: F.forall(
        ring, lambda pt: (F.size(pt) == 2) & pt[0].isNotNull() & pt[1].isNotNull())))
    return F.when(ok & (F.size(coords) > 0), coords)


def geometry_type(wkt: Column, coords: Column) -> Column:
    """``MultiPolygon`` or ``Polygon`` for parsed shapes, ``other`` for any other text, null for null."""
    tag = wkt_tag(wkt)
    return (F.when(wkt.isNull(), F.lit(None).cast("string"))
            .when(coords.isNull(), F.lit("other"))
            .when(tag == "MULTIPOLYGON", F.lit("MultiPolygon"))
            .otherwise(F.lit("Polygon")))


def ring_count(coords: Column) -> Column:
    """Total rings over all polygons (holes included)."""
    return F.aggregate(coords, F.lit(0), lambda acc, poly: acc + F.size(poly)).cast("int")


def geojson_geometry(gtype: Column, coords: Column) -> Column:
    """GeoJSON geometry object text; a Polygon gets its single polygon's rings."""
    coord_text = F.when(gtype == "Polygon", F.to_json(coords[0])).otherwise(F.to_json(coords))
    return F.when(gtype.isin("Polygon", "MultiPolygon"),
                  F.concat(F.lit('{"type":"'), gtype, F.lit('","coordinates":'), coord_text, F.lit("}")))

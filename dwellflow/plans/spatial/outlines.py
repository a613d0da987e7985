"""Point-in-polygon matching of ads to commune outlines, using only equi-joins.

Each outline is indexed by the few cells it overlaps in a grid scaled to its size, and each point is looked up at every
grid resolution in use. Edges are bucketed into horizontal *strips*, so a point is tested only against the edges at its
latitude, regardless of how detailed the outline is.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, max_by

from dwellflow.functions import json_values as js
from dwellflow.functions.measures import INFINITY
from dwellflow.functions.sphere import is_placed
from dwellflow.operators.lineage import evaluate_once, measure
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.market.ads import stored_ads
from dwellflow.session import run_concurrently
from dwellflow.sources.register import COMMUNES, valid_responses, read_responses
from dwellflow.sources.warehouse import Warehouse

# Points within this many degrees of an edge also count as covered by the outline.
EDGE_TOLERANCE = 1e-9
EDGES_PER_STRIP = 32

_MARGIN = f"{2 * EDGE_TOLERANCE}D"
_GEOJSON_FEATURES_SCHEMA = "array<struct<properties: struct<code: variant>, geometry: struct<type: string, coordinates: variant>>>"
_LOCATION_KEY = ["longitude", "latitude"]
_CELL_KEY = ["side", "cell_x", "cell_y"]


def ads_within_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the communes whose ingested outlines cover each geolocated ad, and validate its city code against them.

    ``code_check`` is ``inside``, ``outside``, or ``no_outline`` if the ad's city has no outline. The latest valid
    outline of each commune is used. Edges are straight lines in longitude/latitude space, and outlines may overlap.
    """
    warehouse = Warehouse(spark, data_dir)
    outlines, metrics = measure(
        _read_latest_outlines(warehouse), sides="collect_set(side)"
    )
    cells, strips, commune_codes = run_concurrently(
        spark,
        lambda: as_lookup(_explode_grid_cells(outlines)),
        lambda: as_lookup(_group_edges_by_strip(outlines)),
        lambda: as_lookup(
            outlines.selectExpr(
                "commune_code AS city_insee_code", "true AS has_outline"
            )
        ),
    )
    ads = (
        stored_ads(warehouse)
        .filter(is_placed())
        .select("ad_id", "city_insee_code", *_LOCATION_KEY)
    )
    matched_communes = (
        ads.withColumn("side", explode(lit(metrics["sides"] or [1.0])))
        .selectExpr(
            "ad_id",
            *_LOCATION_KEY,
            "side",
            "floor(longitude / side) AS cell_x",
            "floor(latitude / side) AS cell_y",
        )
        .join(cells, _CELL_KEY)
        .filter("longitude BETWEEN west AND east AND latitude BETWEEN south AND north")
        .withColumn("strip", expr(_strip_index("latitude")))
        .join(strips, ["commune_code", "strip"])
        .filter(_is_covered())
        .groupBy("ad_id")
        .agg(expr("sort_array(collect_set(commune_code)) AS communes"))
    )
    return (
        ads.join(commune_codes, "city_insee_code", "left")
        .join(matched_communes, "ad_id", "left")
        .selectExpr(
            "ad_id",
            "city_insee_code",
            "concat_ws(',', communes) AS commune_codes",
            """CASE WHEN has_outline IS NULL THEN 'no_outline'
            WHEN array_contains(communes, city_insee_code) THEN 'inside' ELSE 'outside' END AS code_check""",
        )
    )


def _read_latest_outlines(warehouse: Warehouse) -> DataFrame:
    """Read each commune's latest valid ``polygons`` (lists of rings), with bounding box, cell size and strip height."""
    polygon_type = "array<array<array<variant>>>"
    raw_polygons = f"""CASE geometry.type WHEN 'Polygon' THEN array(try_cast(geometry.coordinates AS {polygon_type}))
        WHEN 'MultiPolygon' THEN try_cast(geometry.coordinates AS array<{polygon_type}>) END"""
    coordinate = js.number(js.field_from_variant("value"))
    parsed_polygons = f"""transform({raw_polygons}, polygon -> transform(polygon, ring ->
        transform(ring, corner -> transform(corner, value -> {coordinate}))))"""
    is_valid_vertex = (
        f"size(corner) = 2 AND forall(corner, value -> abs(value) < {INFINITY})"
    )
    is_valid_ring = f"size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1) AND forall(ring, corner -> {is_valid_vertex})"
    xs, ys = (
        f"transform(flatten(flatten(polygons)), corner -> corner[{axis}])"
        for axis in (0, 1)
    )
    return (
        valid_responses(read_responses(warehouse), COMMUNES)
        .selectExpr(
            "fetched_at",
            "response_id",
            f"posexplode(try_variant_get(document, '$.features', '{_GEOJSON_FEATURES_SCHEMA}'))",
        )
        .selectExpr("struct(fetched_at, response_id, pos) AS recency", "col.*")
        .selectExpr(
            "recency",
            f"{js.text(js.field_from_variant('properties.code'))} AS commune_code",
            f"{parsed_polygons} AS polygons",
        )
        .transform(evaluate_once, "polygons")
        .filter("commune_code IS NOT NULL AND size(polygons) > 0")
        .filter(
            f"forall(polygons, polygon -> size(polygon) > 0 AND forall(polygon, ring -> {is_valid_ring}))"
        )
        .groupBy("commune_code")
        .agg(max_by("polygons", "recency").alias("polygons"))
        .selectExpr(
            "*",
            f"least(greatest(array_min({xs}), -180), 180) - {_MARGIN} AS west",
            f"least(greatest(array_max({xs}), -180), 180) + {_MARGIN} AS east",
            f"least(greatest(array_min({ys}), -90), 90) - {_MARGIN} AS south",
            f"least(greatest(array_max({ys}), -90), 90) + {_MARGIN} AS north",
        )
        .selectExpr(
            "*",
            "pow(4, floor(log(4, greatest(east - west, north - south, 1e-3)))) AS side",
            f"(north - south) / ceil(size(flatten(flatten(polygons))) / {EDGES_PER_STRIP}) AS strip_height",
        )
    )


def _explode_grid_cells(outlines: DataFrame) -> DataFrame:
    return (
        outlines.drop("polygons")
        .withColumn(
            "cell_x", expr("explode(sequence(floor(west / side), floor(east / side)))")
        )
        .withColumn(
            "cell_y",
            expr("explode(sequence(floor(south / side), floor(north / side)))"),
        )
    )


def _strip_index(latitude: str) -> str:
    return f"floor((least(greatest({latitude}, south), north) - south) / strip_height)"


def _group_edges_by_strip(outlines: DataFrame) -> DataFrame:
    """Group edges by polygon and strip into ``rings``, each holding its ``edges`` that intersect the strip."""
    outline_cols = ["commune_code", "south", "north", "strip_height"]
    edges = """zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)),
        (one, other) -> struct(one[0] AS x0, one[1] AS y0, other[0] AS x1, other[1] AS y1))"""
    first_strip = _strip_index(f"least(y0, y1) - {_MARGIN}")
    last_strip = _strip_index(f"greatest(y0, y1) + {_MARGIN}")
    return (
        outlines.selectExpr(
            *outline_cols, "posexplode(polygons) AS (polygon_no, polygon)"
        )
        .selectExpr(
            *outline_cols, "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
        )
        .selectExpr(*outline_cols, "polygon_no", "ring_no", f"inline({edges})")
        .withColumn("strip", expr(f"explode(sequence({first_strip}, {last_strip}))"))
        .groupBy("commune_code", "strip", "polygon_no", "ring_no")
        .agg(expr("collect_list(struct(x0, y0, x1, y1)) AS edges"))
        .groupBy("commune_code", "strip", "polygon_no")
        .agg(expr("collect_list(struct(ring_no, edges)) AS rings"))
    )


def _is_covered() -> str:
    """Return a ray-casting SQL predicate: inside the exterior ring and no hole, or within tolerance of an edge."""
    x = "(longitude - e.x0)"
    y = "(latitude - e.y0)"
    dx = "(e.x1 - e.x0)"
    dy = "(e.y1 - e.y0)"
    ray_crosses_edge = (
        f"(e.y0 > latitude) <> (e.y1 > latitude) AND {x} < try_divide({dx} * {y}, {dy})"
    )
    enclosing_rings = f"filter(rings, ring -> size(filter(ring.edges, e -> {ray_crosses_edge})) % 2 = 1).ring_no"
    projection = f"least(greatest(try_divide({x} * {dx} + {y} * {dy}, {dx} * {dx} + {dy} * {dy}), 0), 1)"
    is_near_edge = f"hypot({x} - {projection} * {dx}, {y} - {projection} * {dy}) <= {EDGE_TOLERANCE}D"
    return f"{enclosing_rings} = array(0) OR exists(flatten(rings.edges), e -> {is_near_edge})"

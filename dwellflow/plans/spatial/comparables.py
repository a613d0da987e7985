"""Estimate home prices from the k nearest comparable ads, using an equi-join on 3D grid cells.

Three optimizations keep the cost per home stable regardless of ad density, without changing the result:

- Homes with the same building type, rental flag, coordinates and area are deduplicated into a *site*. Each site is
  queried once and contributes only its five smallest ad ids as candidates (*offers*).
- Each site's search radius (``reach``) is limited to a distance known to contain five comparables.
- Hot cells, which many sites query, use branch and bound instead of a pairwise join. They are recursively split into
  bounding boxes by position and area. Each pass evaluates only a box's smallest ad ids, and each site prunes the
  boxes that cannot improve on its fifth-best candidate.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from dwellflow.functions.sphere import (
    chord_distance_m,
    cube,
    distance_m,
    is_placed,
    point,
    explode_nearby_cubes,
    with_z_order,
)
from dwellflow.operators.lineage import evaluate_once, materialize, measure
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits
from dwellflow.plans.market.ads import read_priced_homes
from dwellflow.sources.warehouse import Warehouse

COMPARABLES = 5
COMPARABLE_RADIUS_M = 2_000
COMPARABLE_AREA_RATIO = 1.25
# A cell queried by more sites than this is a hot key, for which branch and bound is cheaper than a pairwise join.
CROWDED_SITES = 1_000

# Cell sizes in metres. Each site uses the smallest one that is at least twice its search radius.
_CUBE_SIDES = (16, 64, 256, 1_024, 4_096)
# Search radii are computed per *patch*, a latitude/longitude bucket at most _PATCH_M metres across.
_PATCHES_PER_DEGREE, _PATCH_M = 100_000, 1.6
# Lead/lag offsets to neighbouring patches on the Z-order curve. The large ones handle fully occupied regions.
_CURVE_STEPS = (1, 2, 3, 4, 16, 32, 48)
# Number of offers evaluated per box in a hot cell, and the maximum size at which a box is evaluated in full.
_HEAD_SIZE, _SHOWN_WHOLE = COMPARABLES, 32
# Approximate fan-out and the dimensions used to split a box's remaining offers.
_SPLIT_WAYS = 40
_SPLIT_FIGURES = ("latitude", "longitude", "area")

_KIND = ["building_type", "is_rental"]
_SITE = [*_KIND, "latitude", "longitude", "area"]
_SPOT = [*_KIND, "band", "latitude", "longitude"]
_LAST_SHOWN_ID = "element_at(head, -1).ad_id"
_PATCH = [*_KIND, "band", "latitude_patch", "longitude_patch"]


def comparable_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each home's price from the five nearest similar-sized ads of its building and deal type within 2 km.

    Ads at the same location are excluded, and distance ties are broken by the smallest ad id.
    """
    homes = read_priced_homes(Warehouse(spark, data_dir)).filter(is_placed())
    offers = materialize(
        homes.withColumn(
            "rank", row_number().over(Window.partitionBy(*_SITE).orderBy("ad_id"))
        )
        .filter(f"rank <= {COMPARABLES}")
        .selectExpr(
            *_SITE, "ad_id", "unit_price", "rank", f"{_area_band('area')} AS band"
        )
    )
    patch_exprs = [
        f"int(rint({axis} * {_PATCHES_PER_DEGREE})) AS {axis}_patch"
        for axis in ("latitude", "longitude")
    ]
    sites = offers.filter("rank = 1").selectExpr(
        *_SPOT, *patch_exprs, "area", "ad_id AS site_id"
    )
    side_cases = " ".join(
        f"WHEN 2 * reach <= {side} THEN {side}" for side in _CUBE_SIDES
    )
    sites, metrics = measure(
        sites.join(_compute_search_radii(sites), _PATCH).selectExpr(
            "*", f"CASE {side_cases} END AS side"
        ),
        sides="collect_set(side)",
    )
    search_cells = _explode_search_cells(sites)
    offer_index = _index_offers_by_cell(offers, metrics["sides"] or _CUBE_SIDES)
    hot_keys, metrics = measure(
        search_cells.groupBy("place")
        .count()
        .filter(f"count > {CROWDED_SITES}")
        .select("place")
    )
    if metrics["rows"]:
        hot_keys = broadcast_if_fits(hot_keys, metrics["bytes"])
        hot_key_candidates = _descend(
            *[
                df.join(hot_keys, "place", "left_semi")
                for df in (search_cells, offer_index)
            ]
        )
        candidates = _join_within_radius(
            *[
                df.join(hot_keys, "place", "left_anti")
                for df in (search_cells, offer_index)
            ]
        )
        candidates = candidates.unionByName(hot_key_candidates)
    else:
        candidates = _join_within_radius(search_cells, offer_index)

    site_valuations = (
        _select_nearest(candidates)
        .groupBy("site_id")
        .agg(
            expr("sort_array(collect_list(struct(rank, ad_id))).ad_id AS ids"),
            avg("unit_price").alias("mean"),
        )
        .join(sites, "site_id")
    )
    return homes.join(site_valuations, _SITE, "left").selectExpr(
        "ad_id",
        "coalesce(array_size(ids), 0) AS comparable_count",
        "concat_ws(',', CAST(ids AS array<string>)) AS comparable_ids",
        "area * mean AS estimated_price",
    )


def _area_band(area: str, offset: float = 0.0) -> str:
    """Return SQL for a log-scale band, just narrow enough that any two areas in it are comparable despite rounding."""
    return (
        f"int(floor((log({COMPARABLE_AREA_RATIO}D, {area}) + {offset}D) * 1.000001D))"
    )


def _compute_search_radii(sites: DataFrame) -> DataFrame:
    """Compute a search radius (``reach``) per patch and band that contains five comparables, capped at the maximum.

    Any five patches in the same band that are far enough away to be distinct locations give an upper bound on the
    radius. Using neighbours along a Z-order curve keeps that bound tight.
    """
    centre_cols = {
        axis: col(f"{axis}_patch") / _PATCHES_PER_DEGREE
        for axis in ("latitude", "longitude")
    }
    patches = sites.select(*_PATCH).distinct().withColumns(centre_cols)
    partitioned_patches = with_z_order(patches, "curve").repartitionByRange(
        *_KIND, "band", "curve"
    )
    patch_points = partitioned_patches.withColumns(
        {"stretch": spark_partition_id(), "point": point()}
    )
    z_order_window = Window.partitionBy("stretch", *_KIND, "band").orderBy("curve")
    offsets = [sign * step for step in _CURVE_STEPS for sign in (-1, 1)]
    neighbours = {
        f"neighbour_{index}": lead("point", offset).over(z_order_window)
        for index, offset in enumerate(offsets)
    }
    # 0.5 m is the smallest distance that rounds to 1 m. The extra metre includes ties with the fifth after rounding.
    kth_distance = f"get(sort_array(filter(chords, metres -> metres >= 0.5D + {_PATCH_M}D)), {COMPARABLES - 1})"
    return (
        patch_points.withColumns(neighbours)
        .withColumn(
            "chords", array(*[chord_distance_m("point", name) for name in neighbours])
        )
        .transform(evaluate_once, "chords")
        .selectExpr(
            *_PATCH,
            f"least({kth_distance} + {_PATCH_M}D, {COMPARABLE_RADIUS_M}) + 1 AS reach",
        )
    )


def _spatial_join_key() -> Column:
    """Hash the cell, building and deal type, and band pair into one join key, which sorts much faster than its parts."""
    return xxhash64(*_KIND, "band_pair", "side", "cube").alias("place")


def _explode_search_cells(sites: DataFrame) -> DataFrame:
    """Explode sites to one row per join key in range. Bands are paired, so a site's three bands need only two rows."""
    min_band_pair, max_band_pair = (
        f"shiftright({_area_band('area', offset)}, 1)"
        for offset in (-1.000001, 1.000001)
    )
    return (
        explode_nearby_cubes(
            sites.withColumn("origin", point()), "origin", "reach", "side"
        )
        .withColumn(
            "band_pair", expr(f"explode(sequence({min_band_pair}, {max_band_pair}))")
        )
        .select(
            _spatial_join_key(),
            *_KIND,
            "site_id",
            "origin",
            "reach",
            col("area").alias("own_area"),
        )
    )


def _index_offers_by_cell(offers: DataFrame, sides: Iterable[int]) -> DataFrame:
    """Return one row per offer and cell size in ``sides``, with its spatial join key."""
    return (
        offers.withColumns({"point": point(), "band_pair": shiftright("band", 1)})
        .withColumn("side", explode(lit(sorted(sides))))
        .withColumn("cube", cube("point", "side"))
        .select(_spatial_join_key(), *_SITE, "point", "ad_id", "unit_price")
    )


def _join_within_radius(search_cells: DataFrame, offer_index: DataFrame) -> DataFrame:
    pairs = search_cells.join(offer_index.hint("merge"), ["place", *_KIND])
    return _candidates(
        pairs.filter(chord_distance_m("origin", "point") <= col("reach"))
    )


def _rounded_distance_m(point_col: str) -> Column:
    return (distance_m("origin", point_col) + 0.5).cast("int")


def _overlaps_area_range(smallest: str, largest: str) -> str:
    """Return a SQL predicate for whether an area range overlaps the site's range of comparable areas."""
    return f"{smallest} <= {COMPARABLE_AREA_RATIO}D * own_area AND own_area <= {COMPARABLE_AREA_RATIO}D * {largest}"


def _candidates(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter site-offer pairs by area and distance, adding the rounded distance as ``metres``."""
    with_distance = pairs.filter(_overlaps_area_range("area", "area")).withColumn(
        "metres", _rounded_distance_m("point")
    )
    projected = with_distance.select(
        "site_id", "ad_id", "unit_price", "metres", *extra_cols
    )
    return evaluate_once(projected, "metres").filter(
        f"metres BETWEEN 1 AND {COMPARABLE_RADIUS_M}"
    )


def _select_nearest(candidates: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("site_id").orderBy("metres", "ad_id"))
    return candidates.withColumn("rank", rank).filter(f"rank <= {COMPARABLES}")


def _descend(search_cells: DataFrame, offer_index: DataFrame) -> DataFrame:
    """Find each site's five nearest candidates in hot cells using branch and bound.

    Each pass evaluates the smallest unvisited ad ids in every box a site is still searching. The remaining offers are
    then split into smaller boxes for the sites whose fifth-best candidate (``fifth``) they could still improve on.
    """
    initial_bound = f"struct(int(reach) + 1 AS metres, {2**63 - 1}L AS ad_id) AS fifth"
    probes = search_cells.selectExpr(
        "place AS parent", "site_id", "origin", "own_area", initial_bound
    )
    box_offers = materialize(
        offer_index.selectExpr("*", "place AS parent", "place AS box")
    )
    top_k = None
    # Rows are few but expensive to process, so use an explicit partition count to prevent coalescing.
    num_partitions = int(
        search_cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while True:
        boxes = as_lookup(_aggregate_boxes(box_offers))
        site_boxes = probes.repartition(num_partitions, "site_id").join(boxes, "parent")
        site_boxes = _promising(
            site_boxes.filter(_overlaps_area_range("min_area", "max_area")),
            "head[0].ad_id",
        )
        candidates = _candidates(
            site_boxes.selectExpr(*probes.columns, "inline(head)"), "fifth"
        )
        within_bound = candidates.filter("struct(metres, ad_id) <= fifth").drop("fifth")
        top_k, metrics = measure(
            _select_nearest(
                within_bound
                if top_k is None
                else within_bound.unionByName(top_k.drop("rank"))
            )
        )

        kth_best = top_k.filter(f"rank = {COMPARABLES}").selectExpr(
            "site_id", "struct(metres, ad_id) AS found"
        )
        with_bounds = site_boxes.filter("size > size(head)").join(
            broadcast_if_fits(kth_best, metrics["bytes"]), "site_id", "left"
        )
        frontier = _promising(
            with_bounds.withColumn("fifth", least("fifth", "found")), _LAST_SHOWN_ID
        )
        probes, metrics = measure(
            frontier.withColumn("parent", col("box")).select(*probes.columns)
        )
        if not metrics["rows"]:
            return top_k.drop("rank")
        box_offers = materialize(
            _subdivide_boxes(
                box_offers,
                boxes.join(probes.selectExpr("parent AS box").distinct(), "box"),
            )
        )


def _aggregate_boxes(box_offers: DataFrame) -> DataFrame:
    """Return each box's ``size``, bounds and ``head`` (the offers with the smallest ad ids)."""
    dimensions = {name: name for name in _SPLIT_FIGURES} | {
        axis: f"point.{axis}" for axis in "xyz"
    }
    bounds = [
        expr(f"{agg}({sql}) AS {agg}_{name}")
        for name, sql in dimensions.items()
        for agg in ("min", "max")
    ]
    heads = (
        box_offers.withColumn(
            "turn", row_number().over(Window.partitionBy("box").orderBy("ad_id"))
        )
        .filter(f"turn <= {_SHOWN_WHOLE}")
        .groupBy("box")
        .agg(
            expr(
                "sort_array(collect_list(struct(ad_id, point, area, unit_price))) AS head"
            )
        )
    )
    box_stats = box_offers.groupBy("box").agg(
        F.min("parent").alias("parent"), count("*").alias("size"), *bounds
    )
    head = expr(f"if(size <= {_SHOWN_WHOLE}, head, slice(head, 1, {_HEAD_SIZE}))")
    return box_stats.join(heads, "box").withColumn("head", head)


def _promising(site_boxes: DataFrame, min_id_expr: str) -> DataFrame:
    """Prune site-box pairs whose box lies entirely at the site's location or cannot improve on its fifth-best match."""
    nearest = [
        f"least(greatest(origin.{axis}, min_{axis}), max_{axis}) AS {axis}"
        for axis in "xyz"
    ]
    farthest = [
        f"if(origin.{a} - min_{a} > max_{a} - origin.{a}, min_{a}, max_{a}) AS {a}"
        for a in "xyz"
    ]
    box_points = {
        "nearest": struct(*map(expr, nearest)),
        "farthest": struct(*map(expr, farthest)),
    }
    lower_bound = struct(
        greatest(_rounded_distance_m("nearest"), lit(1)).alias("metres"),
        expr(min_id_expr).alias("ad_id"),
    )
    return (
        site_boxes.withColumns(box_points)
        .filter((lower_bound <= col("fifth")) & (_rounded_distance_m("farthest") >= 1))
        .drop(*box_points)
    )


def _subdivide_boxes(box_offers: DataFrame, boxes: DataFrame) -> DataFrame:
    """Bucket each box's unvisited offers into child boxes along every non-constant dimension."""
    num_varying_dims = " + ".join(
        f"int(min_{name} < max_{name})" for name in _SPLIT_FIGURES
    )
    num_buckets = f"int(rint(pow({_SPLIT_WAYS}, 1 / greatest({num_varying_dims}, 1))))"
    bucket_exprs = [
        f"width_bucket({name}, min_{name}, max_{name}, {num_buckets})"
        for name in _SPLIT_FIGURES
    ]
    return (
        box_offers.drop("parent")
        .join(boxes, "box")
        .filter(f"ad_id > {_LAST_SHOWN_ID}")
        .withColumns(
            {
                "parent": col("box"),
                "box": expr(f"xxhash64(box, {', '.join(bucket_exprs)})"),
            }
        )
        .select(*box_offers.columns)
    )

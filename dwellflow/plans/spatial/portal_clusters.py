"""Entity resolution for properties listed on multiple portals.

Documents are blocked on a grid whose cell widths match the latitude, longitude, area and price tolerances.
To avoid an all-pairs join between dense cells, every offer is first compared with a small *sample* from each
neighbouring cell, drawn from as many portals as possible. This connects nearly all matching offers. The
remaining offers are then compared only where a match could still merge two clusters, so the
result is exact.
"""

from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from dwellflow.functions.measures import is_positive
from dwellflow.functions.sphere import is_placed
from dwellflow.operators.components import connected_components
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.sizing import broadcast_if_fits
from dwellflow.sources.schemas import DOCUMENT_TABLE
from dwellflow.sources.warehouse import Warehouse

DEGREE_TOLERANCE = 1 / 1024
AREA_TOLERANCE = 1.25
PRICE_RATIO = 1.0625
SCOUTS_PER_CELL = 8
# Two sets of offers are compared pairwise if either has at most this many rows, and split into buckets otherwise.
COMPARED_WHOLE = 64

_SLICES = 6
_KIND = ["city_insee_code", "building_type", "is_rent"]
# Each matching dimension, scaled to units of its tolerance.
_SCALED = {
    "latitude": f"latitude / {DEGREE_TOLERANCE}D",
    "longitude": f"longitude / {DEGREE_TOLERANCE}D",
    "area": f"least(area / {AREA_TOLERANCE}D, 1e9)",
    "price": f"log({PRICE_RATIO}D, price)",
}
_FIGURES = list(_SCALED)
_OFFER = ["source_id", *_KIND, *_FIGURES]
_CELL = [f"{name}_cell" for name in _FIGURES]
_TILE = [f"{name}_tile" for name in _FIGURES]


def cross_portal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that advertise the same property on different portals.

    Documents from different portals match if they share city, building type and transaction type and are within
    tolerance on location, area and price. Clusters are the connected components; unmatched documents are singletons.
    """
    documents = (
        Warehouse(spark, data_dir)
        .read(DOCUMENT_TABLE)
        .select("doc_id", "source_id", "property_ad_data.*")
    )
    # Cells are slightly wider than the tolerances, so rounding never puts matching offers two cells apart.
    cell_cols = [
        expr(f"int(floor({scaled} * 0.999999D)) AS {name}_cell")
        for name, scaled in _SCALED.items()
    ]
    offers, metrics = measure(
        documents.filter(is_placed() & is_positive("price", "area"))
        .dropna(subset=["source_id", *_KIND])
        .groupBy(*_OFFER)
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"), *cell_cols)
    )
    matched = materialize(
        offers.join(_connected_components(offers, metrics["rows"]), "node")
    )
    clusters = matched.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.sum("copies").alias("cluster_size"),
        expr("count(DISTINCT source_id) AS source_count"),
    )
    return documents.join(
        matched.join(clusters, "component"), _OFFER, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(cluster_id, doc_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(source_count, int(source_id IS NOT NULL)) AS source_count",
    )


def _connected_components(offers: DataFrame, offer_count: int) -> DataFrame:
    """Return the ``component`` of every offer with at least one match."""
    sampled, metrics = measure(_sample_offers_per_cell(offers))
    components = connected_components(
        _links(
            _join_neighbouring_cells(offers, sampled, ["node", "source_id", *_FIGURES])
        )
    )
    if metrics["rows"] == offer_count:
        return components

    unsampled = materialize(
        offers.join(sampled, "node", "left_anti").join(components, "node", "left")
    )
    missing_edges, metrics = measure(_edges_between_components(unsampled))
    return (
        connected_components(missing_edges.union(components))
        if metrics["rows"]
        else components
    )


def _sample_offers_per_cell(offers: DataFrame) -> DataFrame:
    """Sample up to ``SCOUTS_PER_CELL`` offers from each cell, round-robin across portals."""
    portal_window = Window.partitionBy(*_KIND, *_CELL, "source_id").orderBy(
        xxhash64("node")
    )
    cell_window = Window.partitionBy(*_KIND, *_CELL).orderBy("turn", "source_id")
    for window in (portal_window, cell_window):
        offers = offers.withColumn("turn", row_number().over(window)).filter(
            f"turn <= {SCOUTS_PER_CELL}"
        )
    return offers.drop("turn")


def _edges_between_components(offers: DataFrame) -> DataFrame:
    """Find the edges that connect different components or offers not yet assigned to one.

    Offers are grouped into a ``piece`` by cell, portal and component, which is null for unassigned offers.
    Only groups whose bounding boxes are within tolerance are compared.
    """
    members = offers.withColumn(
        "piece", F.struct(*_KIND, *_CELL, "component", "source_id")
    )
    bounds = {
        f"{bound}_{name}": f"{bound}({name})"
        for name in _FIGURES
        for bound in ("min", "max")
    }
    groups = members.groupBy(*_KIND, *_CELL, "piece").agg(
        *[expr(sql).alias(name) for name, sql in bounds.items()]
    )
    candidate_pairs = (
        _join_neighbouring_cells(groups, groups, ["piece", *bounds])
        .filter(
            "a.piece.source_id < b.piece.source_id AND (a.piece.component = b.piece.component) IS NOT TRUE"
        )
        .filter(_within_tolerance(_box_extent("a"), _box_extent("b")))
    )
    sides = materialize(
        candidate_pairs.withColumn("pair", monotonically_increasing_id())
    ).selectExpr(
        "array(pair) AS pair", "stack(2, 'a', a.piece, 'b', b.piece) AS (side, piece)"
    )
    offer = F.struct(
        coalesce("component", "node").alias("node"), "source_id", *_FIGURES
    )
    return _bipartite_edges(
        members.select("piece", offer.alias("offer")).join(sides, "piece").drop("piece")
    ).distinct()


def _bipartite_edges(offers: DataFrame) -> DataFrame:
    """Return edges with the same connectivity as all matches between the two sides of each ``pair``.

    If one side is small, offers are compared pairwise. If the bounding boxes are entirely within tolerance, all offers
    are connected to one node. If each side is a single component and their representatives match, one edge suffices.
    Otherwise both sides are bucketed on an unresolved dimension, and the buckets are paired in the next iteration.
    """
    side_aggs = []
    for side in "ab":
        side_offer = f"if(side = '{side}', offer, NULL)"
        bounds = [
            f"{agg}({side_offer}.{name}) AS {agg}_{name}"
            for name in ("node", *_FIGURES)
            for agg in ("min", "max")
        ]
        side_aggs.append(
            expr(
                f"struct({', '.join(bounds)}, count({side_offer}) AS size, min({side_offer}) AS trial) AS {side}"
            )
        )
    farthest = [_swap_bounds(_box_extent(side)) for side in "ab"]
    split_cases = " ".join(
        f"WHEN NOT ({_within_tolerance(*farthest, [name])}) THEN '{name}'"
        for name in _FIGURES
    )
    representatives_match = _within_tolerance(
        _point_extent("a.trial"), _point_extent("b.trial")
    )
    is_resolved = f"a.min_node = a.max_node AND b.min_node = b.max_node AND {representatives_match}"
    step_sql = f"""CASE WHEN {is_resolved} THEN 'settled' WHEN least(a.size, b.size) <= {COMPARED_WHOLE} THEN 'compare'
        {split_cases} ELSE 'all' END AS step"""
    bucket_cases = " ".join(
        f"WHEN '{name}' THEN width_bucket(offer.{name}, own.min_{name}, own.max_{name}, {_SLICES})"
        for name in _FIGURES
    )

    edges = []
    while True:
        offers = materialize(offers)
        nearby = (
            offers.groupBy("pair")
            .agg(*side_aggs)
            .filter(_within_tolerance(_box_extent("a"), _box_extent("b")))
        )
        pairs, metrics = measure(
            nearby.selectExpr("*", step_sql),
            open=f"count_if(step IN {tuple(_FIGURES)})",
        )
        candidates = (
            offers.join(broadcast_if_fits(pairs, metrics["bytes"]), "pair")
            .selectExpr(
                "*", "if(side = 'a', a, b) AS own", "if(side = 'a', b, a) AS other"
            )
            .filter(_within_tolerance(_point_extent("offer"), _box_extent("other")))
        )
        to_compare = candidates.filter("step = 'compare'")
        a, b = (
            to_compare.filter(f"side = '{side}'").selectExpr("pair", f"offer AS {side}")
            for side in "ab"
        )
        resolved = pairs.filter("step = 'settled'").selectExpr(
            "a.min_node AS one", "b.min_node AS other"
        )
        edges += [
            _links(a.join(b, "pair")),
            resolved,
            candidates.filter("step = 'all'").select("offer.node", "a.min_node"),
        ]
        if not metrics["open"]:
            return reduce(DataFrame.union, edges)
        is_linked = "a.min_node = one AND a.max_node = one AND b.min_node = linked AND b.max_node = linked"
        offers = (
            candidates.filter(f"step IN {tuple(_FIGURES)}")
            .join(
                broadcast_if_fits(resolved.toDF("one", "linked"), metrics["bytes"]),
                expr(is_linked),
                "left_anti",
            )
            .selectExpr("*", f"least(CASE step {bucket_cases} END, {_SLICES}) AS slice")
            .selectExpr("*", f"explode(sequence(1L, {_SLICES})) AS partner")
            .selectExpr(
                "pair || if(side = 'a', array(slice, partner), array(partner, slice)) AS pair",
                "side",
                "offer",
            )
        )


def _links(candidates: DataFrame) -> DataFrame:
    """Return an edge for each pair of offers ``a`` and ``b`` from different portals that is within tolerance."""
    matched = candidates.filter(
        f"a.source_id <> b.source_id AND {_within_tolerance(_point_extent('a'), _point_extent('b'))}"
    )
    return matched.selectExpr("a.node AS one", "b.node AS other")


def _join_neighbouring_cells(
    left: DataFrame, right: DataFrame, columns: list[str]
) -> DataFrame:
    """Pair nearby rows that share the ``_KIND`` key, returning their `columns` as structs ``a`` and ``b``.

    The result includes at least all pairs in the same or adjacent cells. Tiles are two cells wide: each left row
    belongs to one tile, and each right row is replicated to the sixteen tiles it touches.
    """
    struct_sql = f"struct({', '.join(columns)})"
    left_tiled = left.selectExpr(
        *_KIND,
        *[
            f"shiftright({cell}, 1) AS {tile}"
            for cell, tile in zip(_CELL, _TILE, strict=True)
        ],
        f"{struct_sql} AS a",
    )
    right_tiled = right.selectExpr(*_KIND, *_CELL, f"{struct_sql} AS b")
    for cell, tile in zip(_CELL, _TILE, strict=True):
        adjacent_tiles = f"array(shiftright({cell} - 1, 1), shiftright({cell} + 1, 1))"
        right_tiled = right_tiled.selectExpr(
            "*", f"explode({adjacent_tiles}) AS {tile}"
        )
    return left_tiled.join(right_tiled.hint("merge"), [*_KIND, *_TILE]).select("a", "b")


Extent = Callable[[str, str], str]


def _point_extent(struct: str) -> Extent:
    return lambda bound, name: f"{struct}.{name}"


def _box_extent(struct: str) -> Extent:
    return lambda bound, name: f"{struct}.{bound}_{name}"


def _swap_bounds(box: Extent) -> Extent:
    """Swap a box's min and max bounds, turning a minimum-distance check into a maximum-distance check."""
    return lambda bound, name: box("max" if bound == "min" else "min", name)


def _within_tolerance(
    first: Extent, second: Extent, dimensions: list[str] = _FIGURES
) -> str:
    """Build a SQL predicate that checks whether two points or boxes are within tolerance on all `dimensions`."""
    tolerances = {
        "latitude": DEGREE_TOLERANCE,
        "longitude": DEGREE_TOLERANCE,
        "area": AREA_TOLERANCE,
    }
    conditions = []
    for name, (upper, lower) in product(dimensions, ((first, second), (second, first))):
        high, low = upper("min", name), lower("max", name)
        is_ratio = name not in tolerances
        conditions.append(
            f"{high} <= {PRICE_RATIO}D * {low}"
            if is_ratio
            else f"{high} - {low} <= {tolerances[name]}D"
        )
    return " AND ".join(conditions)

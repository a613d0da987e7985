"""Map layers built from ad coordinates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from dwellflow.functions.codes import energy_class_label, energy_class_score
from dwellflow.functions.sphere import is_placed, grid_cell_columns
from dwellflow.operators.components import connected_components
from dwellflow.operators.lineage import measure
from dwellflow.plans.geography.places import with_department_code
from dwellflow.plans.market.ads import read_priced_homes, stored_ads
from dwellflow.sources.warehouse import Warehouse

# Cells per degree; each zoom level is a divisor of the highest.
ZOOM_LEVELS = (1, 8, 64)

ZONE_CELLS_PER_DEGREE = 64
# A cell is dense if it has at least DENSE_ADS ads and at least 1 / DENSE_ONE_IN of all ads.
DENSE_ADS, DENSE_ONE_IN = 3, 20_000


def price_grid_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write map tiles of home prices and emission scores at three zoom levels, partitioned by level.

    Ads are aggregated once at the highest zoom level, then rolled up into coarser tiles.
    """
    max_zoom = max(ZOOM_LEVELS)
    homes = read_priced_homes(Warehouse(spark, data_dir)).filter(is_placed())
    tile_cols = [
        expr(f"int(floor({axis} * cells_per_degree / {max_zoom})) AS {axis}")
        for axis in ("cell_y", "cell_x")
    ]
    tiles = (
        homes.withColumns(
            {**grid_cell_columns(max_zoom), "score": energy_class_score("ges")}
        )
        .groupBy("cell_y", "cell_x", "is_rental")
        .agg(
            count("*").alias("ads"),
            F.sum("unit_price").alias("prices"),
            count("score").alias("rated"),
            F.sum("score").alias("scores"),
        )
        .selectExpr("*", f"explode(array{ZOOM_LEVELS}) AS cells_per_degree")
        .groupBy("cells_per_degree", *tile_cols, "is_rental")
        .agg(
            F.sum("ads").alias("ad_count"),
            expr("sum(prices) / sum(ads) AS mean_unit_price"),
            expr("try_divide(sum(scores), sum(rated)) AS mean_ges_score"),
        )
    )
    return Warehouse.for_output(spark, output_dir).replace(
        "price_tiles", tiles, partition_by=["cells_per_degree"]
    )


def map_point_sample(
    spark: SparkSession, data_dir: str, *, per_group: int = 20
) -> DataFrame:
    """Return a weighted sample of ads for a point map, stratified by department and energy class.

    The ads with the smallest hashes in each stratum are selected. Each task applies the limit before the shuffle.
    """
    warehouse = Warehouse(spark, data_dir)
    strata_cols = ["department_code", "energy_class"]
    ads = with_department_code(
        stored_ads(warehouse).filter(is_placed()), warehouse, keep_unknown=True
    )
    ads = ads.withColumn("energy_class", energy_class_label("energy_consumption"))
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        expr("xxhash64('map sample', ad_id)")
    )
    return (
        ads.withColumn("draw_no", row_number().over(sample_window))
        .filter(f"draw_no <= {per_group}")
        .join(ads.groupBy(*strata_cols).count(), strata_cols)
        .selectExpr(
            "ad_id",
            *strata_cols,
            "latitude",
            "longitude",
            "is_rental",
            "price",
            f"count / least(count, {per_group}) AS sample_weight",
        )
    )


def market_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones of high ad density, ignoring city limits, with mean sale unit price and energy score."""
    # Cell ids are in row-major order, so neighbouring cells are at fixed offsets.
    row_stride = 2 * 360 * ZONE_CELLS_PER_DEGREE
    homes = read_priced_homes(Warehouse(spark, data_dir)).filter(is_placed())
    cells, metrics = measure(
        homes.withColumns(
            {
                **grid_cell_columns(ZONE_CELLS_PER_DEGREE),
                "score": energy_class_score("energy_consumption"),
            }
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            expr(f"cell_y * {row_stride}L + cell_x AS node"),
            count("*").alias("ads"),
            expr("count_if(NOT is_rental) AS sales"),
            expr("sum(if(is_rental, NULL, unit_price)) AS sale_prices"),
            count("score").alias("rated"),
            F.sum("score").alias("scores"),
        ),
        ad_count="coalesce(sum(ads), 0)",
    )
    dense_cells = cells.filter(
        f"ads >= {DENSE_ADS} AND ads * {DENSE_ONE_IN} >= {metrics['ad_count']}"
    )
    neighbour_offsets = dense_cells.selectExpr(
        "node AS one",
        f"explode(array(1, {row_stride - 1}, {row_stride}, {row_stride + 1})) AS step",
    )
    edges = neighbour_offsets.selectExpr("one", "one + step AS other").join(
        dense_cells.selectExpr("node AS other"), "other"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(expr("coalesce(component, node) AS zone"))
        .agg(
            expr("min_by(cell_y, node) AS anchor_y"),
            expr("min_by(cell_x, node) AS anchor_x"),
            count("*").alias("cell_count"),
            F.sum("ads").alias("ad_count"),
            expr("try_divide(sum(sale_prices), sum(sales)) AS sale_unit_price"),
            expr("try_divide(sum(scores), sum(rated)) AS mean_energy_score"),
        )
        .drop("zone")
    )

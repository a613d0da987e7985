"""Daily inventory of homes on the market."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from dwellflow.functions.sphere import is_placed
from dwellflow.operators.lineage import measure
from dwellflow.operators.quantiles import MEDIAN, exact_quantiles
from dwellflow.plans.geography.places import with_department_code
from dwellflow.plans.market.ads import DWELLING_KEY, read_priced_homes
from dwellflow.sources.warehouse import Warehouse

POOR_CLASSES = ("F", "G")

_KEY = ["stock_day", "department_code", "is_rental"]


def daily_market_stock(
    spark: SparkSession, data_dir: str, *, days_on_offer: int = 30
) -> DataFrame:
    """Count active, new and F/G-rated dwellings per day, department and transaction type, with the median unit price.

    An ad stays active for `days_on_offer` days, or until superseded by a later ad for the same dwelling. Ads are first
    deduplicated to one per dwelling and day, which bounds each window partition by the number of calendar days.
    The exploded daily rows are partially aggregated before any shuffle.
    """
    warehouse = Warehouse(spark, data_dir)
    offer_struct = (
        f"struct(unit_price, energy_consumption IN {POOR_CLASSES} AS is_poor)"
    )
    day_window = Window.partitionBy(*DWELLING_KEY).orderBy("day")
    active_intervals, metrics = measure(
        read_priced_homes(warehouse)
        .filter(is_placed())
        .groupBy(
            *DWELLING_KEY, expr("unix_date(CAST(publication_date AS date)) AS day")
        )
        .agg(expr(f"max_by({offer_struct}, struct(publication_date, ad_id)) AS offer"))
        .withColumns(
            {
                "previous_day": lag("day").over(day_window),
                "next_day": lead("day").over(day_window),
            }
        )
        .transform(with_department_code, warehouse, keep_unknown=True)
        .selectExpr(
            *_KEY[1:],
            "offer.*",
            "day",
            f"least(next_day, day + {days_on_offer}) - 1 AS last_day",
            f"(day - previous_day <= {days_on_offer}) IS NOT TRUE AS is_new",
        ),
        last_day="coalesce(max(day), 0)",
    )
    active_days = explode(sequence("day", least("last_day", lit(metrics["last_day"]))))
    daily_inventory = active_intervals.withColumn("stock_day", active_days)
    counts = daily_inventory.groupBy(*_KEY).agg(
        count("*").alias("stock_count"),
        expr("count_if(is_new AND stock_day = day) AS new_count"),
        count_if("is_poor").alias("poor_count"),
    )
    medians = exact_quantiles(
        daily_inventory, _KEY, "unit_price", median_unit_price=MEDIAN
    ).drop("value_count")
    return counts.join(medians, _KEY).withColumn(
        "stock_day", date_from_unix_date("stock_day")
    )

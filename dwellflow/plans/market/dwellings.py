"""Ad deduplication, dwelling price history and time on market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct, when

from dwellflow.functions.codes import energy_class_label
from dwellflow.functions.sphere import is_placed
from dwellflow.functions.times import DAY, seconds_between
from dwellflow.operators.ordering import OrderedGroups, adjacent_value, least, total
from dwellflow.plans.market.ads import DWELLING_KEY, read_finite_ads
from dwellflow.sources.schemas import AD_FIELDS, AD_TABLE, FULL_AD_SCHEMA
from dwellflow.sources.warehouse import Warehouse

MAX_GAP_DAYS = 30


def remove_replayed_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ads that differ only in ID and insert time, keeping the earliest inserted row.

    The written table also preserves the columns other jobs stored on that row, such as the imputation flag.
    """
    target = Warehouse.for_output(spark, output_dir).watching(AD_TABLE)
    ads = Warehouse(spark, data_dir).read(AD_TABLE, FULL_AD_SCHEMA)
    extra_columns = ads.drop("inserted_at", "ad_id", *AD_FIELDS).columns
    # This is a sort-based aggregation; putting the date first resolves most comparisons on the first key.
    dedup_key = sorted(AD_FIELDS, key=lambda name: name != "publication_date")
    deduplicated = (
        ads.groupBy(*dedup_key)
        .agg(
            F.min(struct("inserted_at", "ad_id", *extra_columns)).alias("first"),
            count("*").alias("copy_count"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
        .select("first.*", *AD_FIELDS, "copy_count", "last_inserted_at")
    )
    written = target.replace(AD_TABLE, deduplicated)
    return written.select(
        "ad_id", *AD_FIELDS, "inserted_at", "copy_count", "last_inserted_at"
    )


def dwelling_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each dwelling's asking price history with validity periods (SCD Type 2)."""
    one = lit(1)
    price_changes = (
        _group_ads_by_dwelling(Warehouse(spark, data_dir))
        .scan(
            before={"previous_price": adjacent_value("price"), "earlier": total(one)},
            overall={"sightings": total(one), "dwelling_id": least("ad_id")},
        )
        .transform(lambda df: df.filter("price IS DISTINCT FROM previous_price"))
    )
    versions = price_changes.scan(
        before={"earlier_versions": total(one)},
        after={
            "valid_to": adjacent_value("publication_date"),
            "next_earlier": adjacent_value("earlier"),
        },
    )
    history = versions.rows.selectExpr(
        "dwelling_id",
        "CAST(earlier_versions + 1 AS int) AS version_no",
        "price",
        "publication_date AS valid_from",
        "valid_to",
        "coalesce(next_earlier, sightings) - earlier AS sighting_count",
        "try_divide(price, previous_price) AS price_ratio",
    )
    return Warehouse.for_output(spark, output_dir).replace(
        "dwelling_price_history", history
    )


def time_on_market(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compute time on market, price reduction rate and relisting count by energy class.

    Each dwelling's ads are sessionized into listing periods (spells), split at gaps longer than `max_gap_days`.
    """
    max_gap = f"INTERVAL '{max_gap_days}' DAY"
    observation = struct("publication_date", "price")

    def filter_period_boundaries(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"(publication_date <= seen_before + {max_gap}) IS NOT TRUE AS opens",
            f"(seen_next <= publication_date + {max_gap}) IS NOT TRUE AS closes",
        ).filter("opens OR closes")

    listing_periods = (
        _group_ads_by_dwelling(Warehouse(spark, data_dir), "energy_consumption")
        .scan(
            before={"seen_before": adjacent_value("publication_date")},
            after={"seen_next": adjacent_value("publication_date")},
        )
        .transform(filter_period_boundaries)
        .scan(after={"next_end": adjacent_value(observation)})
        .rows.filter("opens")
        .withColumn("last", when(col("closes"), observation).otherwise(col("next_end")))
        .withColumn(
            "days", seconds_between("publication_date", "last.publication_date") / DAY
        )
    )
    return listing_periods.groupBy(
        "is_rental", energy_class_label("energy_consumption").alias("energy_class")
    ).agg(
        count("*").alias("spell_count"),
        avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
        expr("avg(int(last.price < price)) AS reduced_share"),
        count("seen_before").alias("relisted_count"),
    )


def _group_ads_by_dwelling(warehouse: Warehouse, *columns: str) -> OrderedGroups:
    order_by = ["publication_date", "ad_id"]
    ads = (
        read_finite_ads(warehouse)
        .filter(is_placed())
        .select(*DWELLING_KEY, *order_by, "price", *columns)
    )
    return OrderedGroups.of(ads, DWELLING_KEY, order_by)

"""Dashboard summary tables, refreshed incrementally from changes to the ad table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from dwellflow.functions.codes import energy_class_label
from dwellflow.functions.measures import is_finite
from dwellflow.functions.times import moment, month_start
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.geography.places import with_department_code
from dwellflow.sources.parts import Changes
from dwellflow.sources.schemas import AD_TABLE, CITY_TABLE, FULL_AD_SCHEMA
from dwellflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AdSummary:
    """An aggregate of ads by `key`. `contributions` maps each ad, with its ``department_code``, to a row to aggregate.

    Each commit label records the source versions of the ad and city tables, so the summary and its checkpoint are
    updated atomically. New ads are detected by the commit that added them, regardless of their timestamps.
    """

    table: str
    key: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]

    def refresh(
        self,
        source: Warehouse,
        target: Warehouse,
        first_load_until: str | None = None,
        rebuild: bool = False,
    ) -> DataFrame:
        """Merge new ads, recompute the groups affected by updates and deletes, and return the summary.

        The summary is fully rebuilt if the ad table was replaced or the city table has changed. ``new_ad_count`` counts
        the ads added by the latest merge. After a rebuild, these are the ads inserted at or after `first_load_until`.
        """
        ads = source.existing(AD_TABLE)
        cities = source.snapshot(CITY_TABLE)
        last_ads_version, _, label_suffix = (
            target.last_label(self.table) or ""
        ).partition("-")
        is_incremental = not rebuild and label_suffix.startswith(cities.version)
        if is_incremental and last_ads_version == ads.version:
            return target.read(self.table)

        def build_contributions(df: DataFrame, is_new: bool) -> DataFrame:
            enriched = with_department_code(df, source, keep_unknown=True)
            return self.contributions(enriched).withColumn(
                "new_ad_count", lit(int(is_new))
            )

        if changes := is_incremental and ads.changes_since(
            last_ads_version, FULL_AD_SCHEMA
        ):
            base = target.read(self.table).withColumn("new_ad_count", lit(0))
        else:
            all_ads = ads.rows(FULL_AD_SCHEMA)
            is_new_ad = (
                (col("inserted_at") >= moment(first_load_until))
                if first_load_until
                else lit(False)
            )
            base = build_contributions(
                all_ads.filter(~is_new_ad.eqNullSafe(True)), False
            )
            changes = Changes(all_ads.filter(is_new_ad))
            if first_load_until:
                base = target.replace(self.table, self._summed(base))
        if changes.removed is not None:
            stale_keys = as_lookup(
                build_contributions(changes.removed, False)
                .select(struct(*self.key).alias("stale"))
                .distinct()
            )
            is_stale = struct(*self.key) == col("stale")
            recomputed = build_contributions(changes.kept, False).join(
                stale_keys, is_stale, "left_semi"
            )
            base = base.join(stale_keys, is_stale, "left_anti").unionByName(recomputed)
        merged = self._summed(
            base.unionByName(build_contributions(changes.added, True))
        )
        return target.replace(
            self.table, merged, f"{ads.version}-{cities.version}-{uuid4().hex[:8]}"
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        """Aggregate by key, summing numeric columns and taking the maximum of timestamp columns."""
        dtypes = df.drop(*self.key).dtypes
        agg_exprs = [
            (F.max if dtype.startswith("timestamp") else F.sum)(name).alias(name)
            for name, dtype in dtypes
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)


def _market_contributions(ads: DataFrame) -> DataFrame:
    return ads.filter(is_finite("price", "area")).select(
        month_start("publication_date").alias("month_start"),
        "department_code",
        "is_rental",
        energy_class_label("energy_consumption").alias("energy_class"),
        lit(1).alias("ad_count"),
        col("price").alias("price_sum"),
        col("area").alias("area_sum"),
        lit(0).alias("new_ad_count"),
        col("inserted_at").alias("last_inserted_at"),
    )


MARKET_SUMMARY = AdSummary(
    "market_summary",
    ["month_start", "department_code", "is_rental", "energy_class"],
    _market_contributions,
)


def refresh_market_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_until: str = "2025-06-01",
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the market summary with the ads ingested, posted, updated or deleted since its last refresh.

    If the summary does not exist or `rebuild` is set, an initial load builds it from the ads inserted before
    `first_load_until`. ``new_ad_count`` counts the ads added by the latest merge.
    """
    target = Warehouse.for_output(spark, output_dir)
    return MARKET_SUMMARY.refresh(
        Warehouse(spark, data_dir), target, first_load_until, rebuild
    )

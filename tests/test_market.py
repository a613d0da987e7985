"""Test the output tables of the market jobs and the invariants of their metrics."""

from dwellflow.plans.market import plain_sql
from dwellflow.plans.market.prices import class_price_premium
from dwellflow.plans.market.summary import refresh_market_summary
from dwellflow.plans.models.regressions import class_effect_net_of_place
from dwellflow.plans.spatial.maps import price_grid_map
from dwellflow.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, run_sql, write_file, write_tables


def test_incremental_summary_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    ads = run_sql(awkward_dir, "FROM property_ads")
    cities = run_sql(awkward_dir, "FROM geo_cities")
    initial_ads = [ad for ad in ads if ad["inserted_at"] <= at(days=40)]
    folder = write_tables(tmp_path, property_ads=initial_ads, geo_cities=cities)
    refresh_market_summary(spark, folder, folder, first_load_until="2025-04-15")
    write_file(
        folder, "property_ads", [ad for ad in ads if ad["inserted_at"] > at(days=40)]
    )

    expected = run_sql(
        awkward_dir,
        f"SELECT * EXCLUDE (new_ad_count) FROM ({plain_sql.REFRESH_MARKET_SUMMARY})",
    )
    for _ in range(2):
        assert_same_rows(
            refresh_market_summary(spark, folder, folder).drop("new_ad_count"), expected
        )


def test_summary_rebuild_excludes_deleted_ads(spark, awkward_copy):
    warehouse = Warehouse(spark, awkward_copy)
    refresh_market_summary(spark, warehouse.root, warehouse.root)
    warehouse.replace(
        "property_ads", warehouse.read("property_ads").filter("is_rental")
    )
    summary_df = refresh_market_summary(
        spark, warehouse.root, warehouse.root, rebuild=True
    )
    assert {row.is_rental for row in summary_df.collect()} == {True}


def test_price_tiles_are_partitioned_by_zoom_level_with_equal_ad_counts(
    spark, awkward_dir, tmp_path
):
    price_grid_map(spark, awkward_dir, str(tmp_path))
    partition_paths = sorted(tmp_path.glob("price_tiles/*/cells_per_degree=*"))
    ad_counts = [
        spark.read.parquet(str(path)).groupBy().sum("ad_count").first()[0]
        for path in partition_paths
    ]
    assert len(ad_counts) == 3 and len(set(ad_counts)) == 1


def test_class_effects_are_invariant_to_doubling_prices_in_one_city(
    spark, awkward_dir, tmp_path
):
    doubled_prices_sql = "SELECT * REPLACE (price * if(city_insee_code = '07001', 2, 1) AS price) FROM property_ads"
    folder = write_tables(
        tmp_path, property_ads=run_sql(awkward_dir, doubled_prices_sql)
    )
    for job in (class_price_premium, class_effect_net_of_place):
        assert_same_rows(job(spark, folder), job(spark, awkward_dir))

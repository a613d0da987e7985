"""Answer key lookups and list requests in bulk from the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, least, lit

from dwellflow.operators.lineage import measure
from dwellflow.operators.ordering import with_row_number
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits, broadcast_if_small
from dwellflow.plans.api.validation import ADS, PLACES, REPORT_KIND, REPORTS
from dwellflow.plans.geography.places import read_places
from dwellflow.sources.schemas import AD_FIELDS, AD_TABLE, REPORT_TABLE, REQUEST_TABLE
from dwellflow.sources.warehouse import Warehouse

# Ad fields exposed to clients in addition to the id. Excludes the scores and the price per square metre.
PUBLIC_AD_FIELDS = (*AD_FIELDS, "inserted_at")

EQUALITY_FILTERS = (
    "city_insee_code",
    "building_type",
    "is_rental",
    "energy_consumption",
)
RANGE_FILTERS = ("min_price", "max_price", "min_area")
HAS_FILTER = " OR ".join(
    f"query_params.{name} IS NOT NULL" for name in (*EQUALITY_FILTERS, *RANGE_FILTERS)
)
IS_AD_LIST = f"http_method = 'GET' AND resource_name = '{ADS}' AND ad_id IS NULL"

DEFAULT_PAGE_SIZE = 10
_SKIP = "CAST(greatest(query_params.skip_rows, 0) AS bigint)"
# A page covers the rows where `skip` < position <= `last`.
PAGE_BOUNDS = (
    f"{_SKIP} AS skip",
    f"{_SKIP} + greatest(coalesce(query_params.page_size, {DEFAULT_PAGE_SIZE}), 0) AS last",
)

_SMALL_BLOCK, _LARGE_BLOCK = 32, 32_768


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all key lookups for ads, places and reports, flagging whether each row was found."""
    source = Warehouse(spark, data_dir)
    reads = (
        source.read(REQUEST_TABLE)
        .filter("http_method = 'GET'")
        .selectExpr("*", f"{REPORT_KIND} AS report_kind")
    )

    def lookup_rows(
        resources: tuple[str, ...], key: list[str], table: DataFrame, *cols: str
    ) -> DataFrame:
        requests = reads.filter(col("resource_name").isin(*resources)).dropna(
            subset=key
        )
        df = table.selectExpr(*key, *cols, "true AS found")
        return requests.join(df, key, "left").selectExpr(
            "request_id", "resource_name", "found IS TRUE AS found", *cols
        )

    # Semi-join the large tables on the requested ids first, which usually avoids shuffling them.
    requested_ids = as_lookup(reads.select("ad_id", "report_id").distinct())
    ads = source.read(AD_TABLE).join(requested_ids, "ad_id", "left_semi")
    reports = source.read(REPORT_TABLE).join(requested_ids, "report_id", "left_semi")
    responses = [
        lookup_rows((ADS,), ["ad_id"], ads, *PUBLIC_AD_FIELDS),
        lookup_rows(
            PLACES,
            ["resource_name", "geo_code"],
            broadcast_if_small(read_places(source)),
            "place_name",
        ),
        lookup_rows(
            REPORTS,
            ["report_kind", "report_id"],
            reports,
            "success",
            "started_at",
            "inserted_at",
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), responses
    )


def page_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page for each unfiltered ad list request, paginating by id at any offset."""
    source = Warehouse(spark, data_dir)
    ads = source.read(AD_TABLE)
    requests = source.read(REQUEST_TABLE).filter(f"{IS_AD_LIST} AND NOT ({HAS_FILTER})")
    # Sort only the ids, then join back the other columns for the returned rows.
    ids = ads.selectExpr(f"'{ADS}' AS resource_name", "ad_id")
    pages = paginate(
        requests.selectExpr("request_id", "resource_name", *PAGE_BOUNDS),
        ids,
        ["resource_name"],
        "ad_id",
    )
    page_ids = as_lookup(pages.select("request_id", "page_position", "ad_id"))
    return ads.join(page_ids, "ad_id").select(*page_ids.columns, *PUBLIC_AD_FIELDS)


def page_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page for each region, department or city list request, paginating by code."""
    source = Warehouse(spark, data_dir)
    places = read_places(source).drop("geo_level")
    pages = paginate(
        _read_list_requests(source, PLACES, "geo_code"),
        places,
        ["resource_name"],
        "geo_code",
    )
    return pages.select("request_id", "page_position", *places.columns)


def page_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page for each fetching, scheduling or analysis report list request, paginating by id."""
    source = Warehouse(spark, data_dir)
    reports = source.read(REPORT_TABLE)
    ids = reports.selectExpr(
        "concat(report_kind, '_reports') AS resource_name", "report_id"
    )
    pages = paginate(
        _read_list_requests(source, REPORTS, "report_id"),
        ids,
        ["resource_name"],
        "report_id",
    )
    page_ids = as_lookup(pages.select("request_id", "page_position", "report_id"))
    return reports.join(page_ids, "report_id").select(
        "request_id", "page_position", *reports.columns
    )


def paginate(
    requests: DataFrame, df: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Number the rows within each `keys` group and join each request to those where ``skip < position <= last``."""
    sizes = df.groupBy(*keys).agg(count("*").alias("list_size"))
    return join_pages(
        requests.join(sizes, keys),
        with_row_number(df, keys, [order_by], "position"),
        keys,
    )


def join_pages(
    requests: DataFrame, numbered_rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Join requests that have a ``list_size`` to rows that have a ``position``, adding ``page_position``.

    The range join bins positions into blocks, so a page costs the same at any offset. Huge pages use large blocks.
    """
    page_blocks, metrics = measure(
        requests.filter("skip < last AND skip < list_size")
        .withColumn("last", least("last", "list_size"))
        .selectExpr(
            "*",
            f"if(last - skip > {_LARGE_BLOCK}, {_LARGE_BLOCK}, {_SMALL_BLOCK}) AS width",
        )
        .selectExpr(
            "*", "explode(sequence((skip + 1) DIV width, last DIV width)) AS block"
        ),
        widths="collect_set(width)",
    )
    return (
        numbered_rows.withColumn(
            "width", explode(lit(metrics["widths"] or [_SMALL_BLOCK]))
        )
        .selectExpr("*", "position DIV width AS block")
        .join(
            broadcast_if_fits(page_blocks, metrics["bytes"]), [*keys, "width", "block"]
        )
        .filter("position > skip AND position <= last")
        .selectExpr("*", "CAST(position - skip AS int) AS page_position")
    )


def _read_list_requests(
    source: Warehouse, resources: tuple[str, ...], key_column: str
) -> DataFrame:
    is_list_request = (
        f"http_method = 'GET' AND resource_name IN {resources} AND {key_column} IS NULL"
    )
    return (
        source.read(REQUEST_TABLE)
        .filter(is_list_request)
        .selectExpr("request_id", "resource_name", *PAGE_BOUNDS)
    )

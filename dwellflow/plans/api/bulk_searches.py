"""Bulk evaluation of filtered list requests, without joining each request to its matching ads.

Ads are range-partitioned by id into *blocks*. Each search's matches are counted against an index of every block,
regardless of its bounds. Cumulative counts identify the blocks that overlap its page at any offset, and ids are
fetched only from those blocks. A task indexes its block one *slice* at a time and streams out ids as it finds them,
so memory use is independent of block and page size. The cost is sorting the ads plus a few steps per search and slice.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    spark_partition_id,
    struct,
)

from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.range_index import IndexColumns, RangeIndex
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.api.reads import (
    EQUALITY_FILTERS,
    HAS_FILTER,
    IS_AD_LIST,
    PAGE_BOUNDS,
    RANGE_FILTERS,
)
from dwellflow.session import run_concurrently, ship_library
from dwellflow.sources.schemas import AD_TABLE, REQUEST_TABLE
from dwellflow.sources.warehouse import Warehouse

# Approximate number of ads and searches per task.
BLOCK_ADS = 1_000_000
BATCH_SEARCHES = 250_000
# Maximum number of ads that a task indexes at once.
SLICE_ADS = 125_000

_COLUMNS = IndexColumns(EQUALITY_FILTERS, "price", "area")
_RUN_KEY = ("block", "batch", "is_ad")


def answer_ad_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the requested page of ids for each filtered ad list request."""
    ship_library(spark)
    source = Warehouse(spark, data_dir)
    ads = source.read(AD_TABLE).select("ad_id", "price", "area", *EQUALITY_FILTERS)
    requests = (
        source.read(REQUEST_TABLE)
        .filter(f"{IS_AD_LIST} AND ({HAS_FILTER})")
        .selectExpr("request_id", *PAGE_BOUNDS, "query_params.*")
        .select(
            "request_id",
            struct("skip", "last", *EQUALITY_FILTERS, *RANGE_FILTERS).alias("search"),
        )
    )
    has_valid_bounds = " AND ".join(
        f"NOT isnan(search.{name})" for name in RANGE_FILTERS
    )
    block_count = max(1, math.ceil(ads.count() / BLOCK_ADS))
    (searches, metrics), blocks = run_concurrently(
        spark,
        lambda: measure(
            requests.filter(has_valid_bounds)
            .groupBy("search")
            .agg(F.min("request_id").alias("search_no"))
        ),
        lambda: materialize(
            ads.repartitionByRange(block_count, "ad_id").withColumn(
                "block", spark_partition_id()
            )
        ),
    )
    batch_count = max(1, math.ceil(metrics["rows"] / BATCH_SEARCHES))

    def cogroup_and_apply(
        rows: DataFrame,
        block_searches: DataFrame,
        task: Callable,
        schema: str,
        *ad_order: Column,
    ) -> DataFrame:
        replicated_ads = rows.withColumn(
            "batch", expr(f"explode(sequence(0, {batch_count - 1}))")
        )
        batched_searches = block_searches.selectExpr(
            "block",
            f"pmod(hash(search_no), {batch_count}) AS batch",
            "struct(*) AS search",
        )
        return (
            replicated_ads.unionByName(batched_searches, allowMissingColumns=True)
            .repartition("block", "batch")
            .withColumn("is_ad", isnull("search"))
            .sortWithinPartitions(*_RUN_KEY, *ad_order)
            .mapInArrow(partial(_process_blocks, task, SLICE_ADS), schema)
        )

    flat_searches = searches.select("search_no", "search.*")
    search_block_pairs = flat_searches.withColumn(
        "block", expr(f"explode(sequence(0, {block_count - 1}))")
    )
    prior_matches = F.sum("size").over(
        Window.partitionBy("search_no").orderBy("block")
    ) - col("size")
    block_counts = cogroup_and_apply(
        blocks, search_block_pairs, _count, "search_no bigint, block int, size bigint"
    )
    counts_with_offsets = materialize(block_counts.withColumn("before", prior_matches))
    page_ranges = (
        flat_searches.join(counts_with_offsets, "search_no")
        .filter("greatest(before, skip) < least(before + size, last)")
        .withColumns({name: col(name) - col("before") for name in ("skip", "last")})
    )
    page_blocks = blocks.join(
        as_lookup(page_ranges.select("block").distinct()), "block", "left_semi"
    )
    page_matches = cogroup_and_apply(
        page_blocks,
        page_ranges,
        _pick,
        "search_no bigint, ad_id bigint",
        asc_nulls_last("ad_id"),
    )
    totals = counts_with_offsets.groupBy("search_no").agg(F.sum("size").alias("size"))
    page_ids = page_matches.groupBy("search_no").agg(
        expr("sort_array(collect_list(ad_id)) AS ids")
    )
    results = searches.join(totals, "search_no").join(page_ids, "search_no", "left")
    return requests.join(results, "search", "left").selectExpr(
        "request_id",
        "coalesce(size, 0) AS match_count",
        "concat_ws(',', CAST(ids AS array<string>)) AS page_ids",
    )


def _process_blocks(
    task: Callable, slice_ads: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run `task` on each batch of searches and the ad slices of its block. Searches must precede their ads."""
    searches, searches_key = None, None
    for (block, batch, is_ad), runs in groupby(
        _split_on_key_change(rows),
        lambda run: [run[name][0].as_py() for name in _RUN_KEY],
    ):
        if not is_ad:
            searches = pa.Table.from_batches(
                pa.RecordBatch.from_struct_array(run["search"]) for run in runs
            )
            searches_key = block, batch
        elif searches_key == (block, batch):
            for result in task(
                _chunk_batches((run.drop_columns("search") for run in runs), slice_ads),
                searches,
            ):
                yield from result.to_batches()


def _split_on_key_change(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into runs of consecutive rows with the same ``block``, ``batch`` and ``is_ad``."""
    for record_batch in rows:
        keys = np.stack(
            [record_batch[name].to_numpy(zero_copy_only=False) for name in _RUN_KEY]
        )
        boundaries = 1 + np.flatnonzero(np.diff(keys).any(axis=0))
        yield from (
            record_batch[start:end]
            for start, end in pairwise([0, *boundaries, len(record_batch)])
        )


def _chunk_batches(
    record_batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Rechunk record batches into tables of `size` rows; the last table may be smaller."""
    buffer, remaining = [], size
    for record_batch in record_batches:
        while len(record_batch) >= remaining:
            yield pa.Table.from_batches([*buffer, record_batch[:remaining]])
            record_batch = record_batch[remaining:]
            buffer = []
            remaining = size
        buffer.append(record_batch)
        remaining -= len(record_batch)
    if remaining < size:
        yield pa.Table.from_batches(buffer)


def _count(slices: Iterable[pa.Table], searches: pa.Table) -> Iterator[pa.Table]:
    counts = sum(RangeIndex(ads, searches, _COLUMNS).counts() for ads in slices)
    yield searches.select(["search_no", "block"]).append_column(
        "size", [counts]
    ).filter(counts > 0)


def _pick(slices: Iterable[pa.Table], searches: pa.Table) -> Iterator[pa.Table]:
    """Yield the ad ids on each search's page from slices sorted by id, dropping searches whose page is complete."""
    page_starts = searches["skip"].to_numpy()
    page_ends = np.minimum(searches["last"].to_numpy(), searches["size"].to_numpy())
    for ads in slices:
        counts = RangeIndex(ads, searches, _COLUMNS).counts()
        overlaps_page = np.maximum(page_starts, 0) < np.minimum(page_ends, counts)
        has_more = page_ends > counts
        if len(slice_searches := searches.filter(overlaps_page)):
            for search_indices, ad_indices in RangeIndex(
                ads, slice_searches, _COLUMNS
            ).pages(page_starts[overlaps_page], page_ends[overlaps_page]):
                yield pa.table(
                    {
                        "search_no": slice_searches["search_no"].take(search_indices),
                        "ad_id": ads["ad_id"].take(ad_indices),
                    }
                )
        if not has_more.any():
            return
        searches = searches.filter(has_more)
        page_starts = (page_starts - counts)[has_more]
        page_ends = (page_ends - counts)[has_more]

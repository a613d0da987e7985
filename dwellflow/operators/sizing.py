"""Size-based heuristics for broadcast joins and for repartitioning before expensive transformations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellflow.operators.lineage import measure
from dwellflow.sources import files

BROADCAST_BYTES = 32 * 2**20
BROADCAST_FILE_BYTES = 16 * 2**20
SMALL_FILE_COUNT = 64
# Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 * 2**20


def broadcast_if_fits(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` (measured or an upper bound) fits the limit; otherwise the join shuffles."""
    return broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it if it fits, to avoid shuffling the large side."""
    materialized, metrics = measure(rows)
    return broadcast_if_fits(materialized, metrics["bytes"])


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small; otherwise the join shuffles.

    Use only for DataFrames that have no more rows than their input files.
    """
    paths = files.list_input_files(dimension, SMALL_FILE_COUNT)
    is_small = (
        paths
        and sum(files.size(dimension.sparkSession, path) for path in paths)
        <= BROADCAST_FILE_BYTES
    )
    return broadcast(dimension) if is_small else dimension


def spread(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition by `keys` if scanning the input files would use fewer than half of the cores.

    A streaming DataFrame has no input files, so pass its source table as `like`.
    """
    spark = rows.sparkSession
    paths = files.list_input_files(rows if like is None else like, SMALL_FILE_COUNT)
    if not paths:
        return rows
    core_count = spark.sparkContext.defaultParallelism
    task_count = sum(
        min(
            files.row_group_count(spark, path),
            1 + files.size(spark, path) // MIN_SPLIT_BYTES,
        )
        for path in paths
    )
    return rows.repartition(core_count, *keys) if 2 * task_count < core_count else rows

"""Generate consecutive ids and offsets for new rows per partition, avoiding a sort or shuffle."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from dwellflow.operators.lineage import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def partition_row_number(partition_offsets: Mapping[int, int]) -> Column:
    """Number the rows of each partition consecutively from its offset (default 0), without a shuffle."""
    offsets_sql = ", ".join(
        f"{partition_offsets.get(index, 0)}L"
        for index in range(max(partition_offsets, default=0) + 1)
    )
    return expr(
        f"coalesce(get(array({offsets_sql}), spark_partition_id()), 0L) "
        f"+ monotonically_increasing_id() % {_ROWS_PER_PARTITION}"
    )


def consecutive_ids(partition_sizes: Mapping[int, int], first_id: int) -> Column:
    """Return consecutive ids starting at `first_id` for a materialized DataFrame with the given partition sizes."""
    partitions = sorted(partition_sizes)
    offsets = accumulate(
        (partition_sizes[partition] for partition in partitions), initial=first_id
    )
    return partition_row_number(dict(zip(partitions, offsets, strict=False)))


def with_consecutive_ids(df: DataFrame, id_column: str, first_id: int) -> DataFrame:
    """Add a column of consecutive ids in the existing row order, without a shuffle."""
    materialized_df = materialize(df)
    partition_sizes = dict(
        materialized_df.groupBy(spark_partition_id()).count().collect()
    )
    return materialized_df.withColumn(
        id_column, consecutive_ids(partition_sizes, first_id)
    )


def next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 if the DataFrame is empty."""
    return df.selectExpr(f"coalesce(max({id_column}), 0) + 1").first()[0]

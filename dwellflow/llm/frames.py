"""DataFrame helpers that preserve the caller's columns and handle skewed keys."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    md5,
    sequence,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from dwellflow.llm.words import slice_bounds
from dwellflow.operators import sizing
from dwellflow.operators.lineage import measure, estimate_total_bytes
from dwellflow.session import ship_library

MAX_HOT_KEYS = 40_000
# Salted keys are hash-partitioned, so each task needs several salts to balance the load.
SALTS_PER_TASK = 4
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size, unless the session already sets it.

    Several copies of each batch are held off-heap, in the JVM and in Python, and Spark's default limit is 64 MB.
    """
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_digest() -> Column:
    """Return a 128-bit digest of the text for use as a join key."""
    return unhex(md5(text_or_empty()))


def row_key() -> Column:
    """Return a 128-bit digest of ID and text that identifies a row even if its ID is null or not unique."""
    return unhex(
        md5(
            concat_ws(
                ":", coalesce(col("doc_id").cast("string"), lit("")), text_or_empty()
            )
        )
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorized function to a text column in slices of about 1 MB."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_bounds(texts)]
        )

    return arrow_udf(apply_in_slices, return_type)(text.cast("string"))


def skew_aware_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    only: str = "true",
) -> DataFrame:
    """Left join the `lookup_df` rows that satisfy `only`, adding each match (or null) as the struct `output_col`.

    The lookup table must have a unique ``key``, include every potentially hot key, and give each key's row count in
    `df` as ``n_rows``. The filtered table is broadcast if its measured size allows. Otherwise a shuffle join is used,
    with null and hot keys salted across several partitions, whether or not they satisfy `only`.
    """
    materialized_df, metrics = measure(
        lookup_df,
        total="sum(n_rows)",
        wanted_bytes=estimate_total_bytes(lookup_df, only),
    )
    key_col, salt_col, salt_count_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("key", "salt", "spread")
    )
    lookup_cols = [
        col("key").alias(key_col),
        struct(*lookup_df.drop("key").columns).alias(output_col),
    ]
    keyed_df = df.withColumn(key_col, join_key)
    filtered_df = materialized_df.filter(only)
    if metrics["wanted_bytes"] <= sizing.BROADCAST_BYTES or not metrics["wanted_bytes"]:
        return keyed_df.join(
            broadcast(filtered_df.select(*lookup_cols)), key_col, "left"
        ).drop(key_col)

    max_salts = min(SALTS_PER_TASK * get_shuffle_partitions(df), MAX_HOT_KEYS)
    salt_count = ceil(col("n_rows") * max_salts / metrics["total"])
    hot_keys_df = materialized_df.filter(salt_count > 1).select(
        lookup_cols[0], salt_count.alias(salt_count_col)
    )
    row_salt_count = when(isnull(key_col), max_salts).otherwise(
        coalesce(salt_count_col, lit(1))
    )
    return (
        keyed_df.join(broadcast(hot_keys_df), key_col, "left")
        .withColumn(salt_col, spark_partition_id() % row_salt_count)
        .join(
            filtered_df.select(
                *lookup_cols, explode(sequence(lit(0), salt_count - 1)).alias(salt_col)
            ),
            [key_col, salt_col],
            "left",
        )
        .drop(key_col, salt_col, salt_count_col)
    )

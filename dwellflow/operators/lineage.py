"""Materialize intermediate results to avoid recomputation, and collect metrics in the same pass."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from dwellflow.session import checkpoint_folder

_WORD_BYTES = "8L"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory, so it survives executor loss."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and delete its shuffle files without waiting for garbage collection."""
    materialized_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def measure(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect metrics in one pass: ``rows``, ``bytes`` and the named SQL aggregates."""
    observation = Observation()
    metric_exprs = {
        "rows": "count(*)",
        "bytes": estimate_total_bytes(rows),
        **aggregates,
    }
    observed_df = rows.observe(
        observation, *[expr(sql).alias(name) for name, sql in metric_exprs.items()]
    )
    return materialize(observed_df), observation.get


def estimate_total_bytes(rows: DataFrame, condition: str = "true") -> str:
    """Return a SQL aggregate that estimates the in-memory size in bytes of the rows matching `condition`."""
    row_bytes = " + ".join(
        _estimate_value_bytes(f"`{field.name}`", field.dataType)
        for field in rows.schema
    )
    return f"coalesce(sum(if({condition}, {_WORD_BYTES} + {row_bytes}, 0)), 0)"


def evaluate_once(rows: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating the named columns.

    Predicate pushdown inlines projected expressions into each filter. Passing the columns through a
    single-row generator blocks pushdown for them; filters on other columns still reach the scan.
    """
    other_columns = [name for name in rows.columns if name not in names]
    return rows.selectExpr(
        *other_columns, f"inline_outer(array(struct({', '.join(names)})))"
    )


def _estimate_value_bytes(value_sql: str, data_type: DataType) -> str:
    """Return SQL estimating a value's size: 8 bytes, plus the payload for strings, binaries, arrays and structs."""
    match data_type:
        case StructType():
            payload_bytes = " + ".join(
                _estimate_value_bytes(f"{value_sql}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType():
            payload_bytes = f"coalesce(aggregate({value_sql}, 0L, (size, item) -> size + {_estimate_value_bytes('item', data_type.elementType)}), 0)"
        case StringType() | BinaryType():
            payload_bytes = f"coalesce(octet_length({value_sql}), 0)"
        case _:
            return _WORD_BYTES
    return f"({_WORD_BYTES} + {payload_bytes})"

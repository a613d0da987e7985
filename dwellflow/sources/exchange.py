"""Table import and export for any Spark data source, such as JSON or CSV files, JDBC or a document store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dwellflow.sources.schemas import TABLES
from dwellflow.sources.warehouse import Warehouse

# Formats with no embedded schema. They are read with the declared schema, and a malformed row raises an error.
TEXT_FORMATS = ("json", "csv")

_READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST"},
    "jdbc": {"preferTimestampNTZ": "true"},
}
# Spark's text formats write timestamps with only millisecond precision by default.
_WRITE_OPTIONS = dict.fromkeys(
    TEXT_FORMATS, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
)


def import_table(
    target: Warehouse,
    table: str,
    source_format: str,
    options: Mapping[str, str],
    label: str | None = None,
) -> DataFrame:
    """Append rows from an external source to an input table, at most once per label.

    `options` are passed to Spark's reader. Columns are matched by name, and missing columns are filled with nulls.
    """
    if table not in TABLES:
        raise ValueError(f"{table} is none of the input tables: {', '.join(TABLES)}")
    schema = StructType.fromDDL(TABLES[table])
    reader = target.spark.read.format(source_format).options(
        **_READ_OPTIONS.get(source_format, {}) | dict(options)
    )
    df = (
        reader.schema(schema).load()
        if source_format in TEXT_FORMATS
        else reader.load().to(schema)
    )
    return target.append(table, df, label)


def export_rows(
    df: DataFrame, sink_format: str, options: Mapping[str, str], append: bool = False
) -> None:
    """Write rows to an external sink without overwriting. The target must not exist unless `append` is set."""
    writer = df.write.format(sink_format).options(
        **_WRITE_OPTIONS.get(sink_format, {}) | dict(options)
    )
    writer.mode("append" if append else "errorifexists").save()

"""Read and parse the three CSV files of a geography edition.

The files use no quoting, and invalid lines must be reported by line number. They are therefore read as
numbered text lines and split using the layouts below instead of Spark's CSV reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace, split

from dwellflow.functions.json_values import DECIMAL_TEXT_PATTERN, INTEGER_TEXT_PATTERN
from dwellflow.functions.measures import INFINITY
from dwellflow.operators.lineage import materialize
from dwellflow.operators.ordering import with_row_number

REGION_FILE = "regions.csv"
DEPARTMENT_FILE = "departments.csv"
CITY_FILE = "cities.csv"

# The fields of each file in column order, mapped to the type they are parsed as.
_TERRITORY_FIELDS = {
    "geo_code": "numeric code",
    "place_name": "text",
    "area": "decimal",
    "population": "integer",
    "capital_city_insee_code": "text",
}
LAYOUTS = {
    REGION_FILE: _TERRITORY_FIELDS,
    DEPARTMENT_FILE: {**_TERRITORY_FIELDS, "parent_code": "text"},
    CITY_FILE: {
        "geo_code": "text",
        "zip_code": "integer",
        "place_name": "text",
        "latitude": "optional decimal",
        "longitude": "optional decimal",
        "parent_code": "text",
    },
}


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the edition's files in `directory` as rows of ``file_name``, ``line_no`` and ``line_text``."""
    lines = spark.read.text(f"{directory}/{{{','.join(LAYOUTS)}}}").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    numbered = with_row_number(
        materialize(lines), ["file_name"], ["block", "position"], "line_no"
    )
    return numbered.select("file_name", "line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns and add its validation error as ``fault``.

    The value is ``bad_line`` for a wrong field count or an unparseable number, ``repeated_code`` if an earlier
    valid line in the file has the same code, and null for lines that should be loaded.
    """
    parse_cases: dict[str, list[str]] = {}
    validation_cases = []
    for file_name, layout in LAYOUTS.items():
        conditions = [f"size(fields) = {len(layout)}"]
        for index, (name, field_type) in enumerate(layout.items()):
            field = f"get(fields, {index})"
            parse_cases.setdefault(name, []).append(
                f"WHEN '{file_name}' THEN {_parse_field_sql(field, field_type)}"
            )
            allow_empty_sql = (
                f" OR {field} = ''" if field_type == "optional decimal" else ""
            )
            conditions.append(f"({name} IS NOT NULL{allow_empty_sql})")
        validation_cases.append(f"WHEN '{file_name}' THEN {' AND '.join(conditions)}")

    parsed = materialize(
        lines.filter(f"line_no <> 1 AND file_name IN {tuple(LAYOUTS)}")
        .withColumn(
            "fields", split(regexp_replace("line_text", r"(?U)^\s+|\s+\z", ""), ",")
        )
        .selectExpr(
            "*",
            *[
                f"CASE file_name {' '.join(cases)} END AS {name}"
                for name, cases in parse_cases.items()
            ],
        )
        .selectExpr("*", f"CASE file_name {' '.join(validation_cases)} END AS is_good")
        .drop("fields")
    )
    first_seen = (
        parsed.filter("is_good")
        .groupBy("file_name", "geo_code")
        .agg(F.min("line_no").alias("first_line_no"))
    )
    error_code = expr(
        "CASE WHEN NOT is_good THEN 'bad_line' WHEN line_no > first_line_no THEN 'repeated_code' END"
    )
    joined = parsed.join(first_seen, ["file_name", "geo_code"], "left")
    return joined.select(*lines.columns, *parse_cases, error_code.alias("fault"))


def _parse_field_sql(field: str, field_type: str) -> str:
    integer = f"CASE WHEN {field} RLIKE r'{INTEGER_TEXT_PATTERN}' THEN try_cast({field} AS int) END"
    number = f"try_cast({field} AS double)"
    decimal = f"CASE WHEN {field} RLIKE r'{DECIMAL_TEXT_PATTERN}' AND abs({number}) < {INFINITY} THEN {number} END"
    return {
        "text": field,
        "integer": integer,
        "numeric code": f"CAST({integer} AS string)",
        "decimal": decimal,
        "optional decimal": decimal,
    }[field_type]

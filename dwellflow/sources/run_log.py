"""The monitoring table, to which every stage appends a report of each run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dwellflow.functions.times import moment, seconds_between, utc_now
from dwellflow.sources.schemas import REPORT_TABLE
from dwellflow.sources.sequence import IdSequence
from dwellflow.sources.warehouse import Warehouse

FETCHING, SCHEDULING, ANALYSIS = REPORT_KINDS = ("fetching", "scheduling", "analysis")

# How a source was fetched.
FETCH_TYPES = {"SCRAP": 1, "API": 2, "XML": 3}


def read_reports(warehouse: Warehouse, kind: str) -> DataFrame:
    """Read the stored reports of the given kind."""
    return warehouse.read(REPORT_TABLE).filter(f"report_kind = '{kind}'")


def report_id_sequence(target: Warehouse) -> IdSequence:
    """Return the ID sequence shared by the reports of all stages and those posted through the API."""
    return IdSequence(target, REPORT_TABLE, "report_id")


def build_run_report(
    spark: SparkSession, started_at: datetime, success: bool = True, **metrics: int
) -> DataFrame:
    """Build a single-row run report, using the current time as the end time."""
    timestamps_sql = f"TIMESTAMP_NTZ '{started_at}' AS started_at, TIMESTAMP_NTZ '{utc_now()}' AS ended_at"
    metrics_sql = "".join(f", {value}L AS {name}" for name, value in metrics.items())
    return spark.sql(f"SELECT {timestamps_sql}, {success} AS success{metrics_sql}")


def to_report_rows(runs: DataFrame, kind: str) -> DataFrame:
    """Convert runs of one kind to monitoring table rows. Counts that overflow a 32-bit column become null."""
    count_columns = [
        name
        for name in ("item_processed_count", "scheduled_ads_count")
        if name in runs.columns
    ]
    report_columns = {
        "report_kind": lit(kind),
        "duration_in_seconds": seconds_between("started_at", "ended_at"),
        "inserted_at": moment(utc_now()),
        **{name: col(name).try_cast("int") for name in count_columns},
    }
    return runs.withColumns(report_columns)

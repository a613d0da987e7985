"""SparkSession defaults, the shared checkpoint directory, and session-level helpers."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellflow.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per department or month exceed the default of 128 groups, which triggers sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Streaming state can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHIPPING, _SHIPPED_TO = Lock(), WeakSet()


def open_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("dwellflow").config(
        map=DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            shared_dir or Path(tempfile.mkdtemp(prefix="dwellflow-")).as_uri()
        )
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage for a job that was given no output directory."""
    return f"{checkpoint_folder(spark)}/output-{uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors once per application. No-op when loaded from a ``--py-files`` archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIPPING:
        if not package_dir.is_dir() or sc in _SHIPPED_TO:
            return
        with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        archive_path = (
            f"{checkpoint_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
        )
        files.create(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _SHIPPED_TO.add(sc)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted coefficients, whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

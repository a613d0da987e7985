"""File system helpers built on the Hadoop FileSystem API, so that any storage scheme works.

PySpark has no API for these operations, so this module calls the JVM directly.
"""

from functools import cache
from os.path import commonprefix
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names, fetched from the JVM as one string. A missing directory gives an empty list."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    paths_str = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{paths_str[1:-1]}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[
        1:
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def combine_globs(spark: SparkSession, first: str, second: str) -> str:
    """Combine two paths or globs on the same file system into a single glob."""
    paths = [qualify_path(spark, path) for path in (first, second)]
    prefix = commonprefix(paths).rpartition("/")[0] + "/"
    if prefix == "/" or prefix.endswith("://"):
        raise ValueError(f"{first} and {second} are on different file systems")
    return f"{prefix}{{{','.join(path.removeprefix(prefix) for path in paths)}}}"


def try_claim_folder(spark: SparkSession, directory: str, entry: str) -> bool:
    """Try to create a directory containing `entry`. Only one of several concurrent callers succeeds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if fs.exists(hadoop_path):
        return False
    staging_dir = f"{directory.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs.mkdirs(_get_filesystem_and_path(spark, f"{staging_dir}/{entry}")[1])
    # If another job won the race, the rename moves the staging directory inside the winner's, which is harmless.
    fs.rename(_get_filesystem_and_path(spark, staging_dir)[1], hadoop_path)
    if not fs.exists(hadoop_path):
        raise OSError(f"could not create {directory}")
    return exists(spark, f"{directory}/{entry}")


def publish(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Rename a staging directory to its final path, which must not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_dir)[1], hadoop_path
    ):
        raise FileExistsError(
            f"could not publish {path}; is another job writing the same table?"
        )


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_input_files(df: DataFrame, max_files: int) -> list[str] | None:
    """Return the URIs of the DataFrame's input files, or None if there are more than `max_files`."""
    uris = df._jdf.inputFiles()
    return list(uris) if len(uris) <= max_files else None


def size(spark: SparkSession, uri: str) -> int:
    """Return the size of a file in bytes."""
    return _input_file(spark, uri).getLength()


def row_group_count(spark: SparkSession, uri: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    reader = _java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        _input_file(spark, uri)
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def _java_class(spark: SparkSession, class_name: str):
    return _lookup_jvm_class(spark._jvm, class_name)


@cache
def _lookup_jvm_class(jvm, class_name: str):
    return getattr(jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _input_file(spark: SparkSession, uri: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(
        _java_class(spark, "java.net.URI")(uri)
    )
    input_file_class = _java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    return input_file_class.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())

"""Shared storage for intermediate results, and file system helpers."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local sessions fall back to a
    temporary folder when it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return a unique name, prefixed with `label`, that is valid for a folder or a database."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(label)}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write `rows` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage and is resilient to executor loss. Unlike a checkpoint, the Parquet
    copy supports column pruning and gives the optimizer accurate size statistics. It is deleted
    when the application exits.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, "intermediate")
    rows.write.parquet(folder, compression=compression)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of entries directly under `folder`, or [] if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def file_size(spark: SparkSession, location: str) -> int | None:
    """Return the size of a file in bytes, or None for a folder."""
    fs, path = _get_fs_and_path(spark, location)
    status = fs.getFileStatus(path)
    return status.getLen() if status.isFile() else None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as required by the catalog."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and its parents if needed, and return its fully qualified path."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return qualify_path(spark, folder)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_note(spark: SparkSession, location: str, text: str) -> None:
    """Like `write_text_file`, but rename a temporary file so readers never see a partial write."""
    folder, _, name = location.rpartition("/")
    temp_path = f"{folder}/_{unique_name(name)}"
    write_text_file(spark, temp_path, text)
    fs, path = _get_fs_and_path(spark, location)
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, temp_path)[1], path):
        raise FileExistsError(location)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the content of a small text file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`, on any storage Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

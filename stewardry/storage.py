"""Helpers for small control files and scratch tables on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from stewardry.errors import NoSharedFolderError

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that every process resolves it the same way."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI for PyArrow's ``FileSystem.from_uri``."""
    return quote(re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path)), safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file as a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small control file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.staged")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. The caller must have named and written it in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def generate_unique_name() -> str:
    """Generate a folder name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    Only a session that runs on one machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stewardry-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/stewardry/{purpose}/{generate_unique_name()}"


def write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    return written_df.select(*df.columns) if partition_by else written_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a scratch table in the shared folder.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate
    size statistics for planning downstream joins.
    """
    folder = new_shared_path(df.sparkSession, "scratch")
    if (scratch_folders := _scratch_tables.get()) is not None:
        scratch_folders.append(folder)
    return write_and_read(df, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` created inside this block.

    Any DataFrame that depends on one of them must be consumed before the block ends.
    """
    scratch_folders: list[str] = []
    token = _scratch_tables.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for folder in scratch_folders:
            remove_owned_folder(spark, folder)

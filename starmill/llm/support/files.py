"""File I/O on shared storage. Python workers can access mounted directories or any URI that Arrow supports."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from starmill.sources.folders import Folder
from starmill.sources.scratch import materialize


def require_empty_folder(spark: SparkSession, path: str) -> Folder:
    """Return the output folder, raising if it is not empty to avoid mixing files from different runs."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize a shuffle result with few columns as one evenly sized file per core, to avoid small files."""
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def compute_listing_digest(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every data file at or under ``paths``, without opening any."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return (
        files.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or ""
    )


def to_local_path(path: str) -> str | None:
    """Convert a qualified Hadoop path to a local path, or return None if it is not a ``file:`` URI."""
    return re.sub(r"^file:(//)?", "", path) if path.startswith("file:") else None


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task failures, retries and speculative execution are safe."""
    filesystem, file_path = _resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    local_path = to_local_path(path)
    return (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(quote(path, safe=":/@"))
    )

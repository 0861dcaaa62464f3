"""Run vectorized code in Spark's Python workers, on batches of bounded size."""

import io
from collections.abc import Callable, Iterable, Iterator
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, udf

import starmill
from starmill.sources.scratch import get_shared_root

# Vectorized code needs tens of bytes of working memory per byte of text.
CHUNK_BYTES = 1024 * 1024

_shipped_applications: set[str] = set()
_ship_lock = Lock()


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. Each call receives one chunk of complete, non-null texts."""
    _ship_package_to_workers(SparkSession.active())

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in chunk_slices(texts, chunk_bytes)]
        )

    return apply_in_chunks(text_or_empty())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after ensuring that workers can import this package."""
    _ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``applyInArrow`` after ensuring that workers can import this package. The caller must bound group sizes."""
    _ship_package_to_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(func, schema)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts, each covering at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // chunk_bytes, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(texts)]):
        yield slice(start, end)
        # Workers are reused, and Arrow's allocator would otherwise retain peak memory across jobs.
        pa.default_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Ship this package to the workers once per application, unless they can already import it."""
    sc = spark.sparkContext
    package_dir = Path(starmill.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_applications:
            return
        is_installed = udf(lambda name: find_spec(name) is not None, "boolean")
        if (
            not spark.range(1, numPartitions=1)
            .select(is_installed(lit(package_dir.name)))
            .first()[0]
        ):
            zip_buffer = io.BytesIO()
            with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.write(module, module.relative_to(package_dir.parent))
            root = get_shared_root(spark)
            zip_path = (
                f"{root.make_child('starmill-code', temporary=True)}/starmill.zip"
            )
            root.write_bytes(zip_path, zip_buffer.getvalue())
            sc.addPyFile(root.path_of(zip_path))
        _shipped_applications.add(sc.applicationId)

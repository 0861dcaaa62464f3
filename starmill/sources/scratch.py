"""Persist intermediate results to shared storage so they survive executor loss."""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse if all machines see that."""
    checkpoint_dir = spark.sparkContext.getCheckpointDir() or ""
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not path and not is_local(spark) and warehouse_dir.startswith("file:"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    root = Folder(spark, path or f"{warehouse_dir}/starmill-scratch")
    # Spark reads this setting only at startup, so apply later changes explicitly.
    if not checkpoint_dir.startswith(root.path):
        spark.sparkContext.setCheckpointDir(root.path)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted on scope exit, or on Spark exit if no scope is active."""
    root = get_shared_root(spark)
    name = root.make_child(f"starmill-{purpose}", temporary=_scope.get() is None)
    register_scope_cleanup(lambda: root.discard_child(name))
    return root.path_of(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the scratch folders, checkpoints and namespaces created inside the block.

    Long-running jobs need this to avoid accumulating scratch data.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_scope_cleanup(cleanup: Callable[[], object]) -> bool:
    """Register ``cleanup`` to run when the enclosing scope exits. Return whether a scope is active."""
    scope = _scope.get()
    if scope is not None:
        scope.callback(cleanup)
    return scope is not None


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and row order."""
    sc = df.sparkSession.sparkContext
    get_shared_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    rdd_id = checkpointed_df._jdf.queryExecution().logical().rdd().id()
    # Spark's ContextCleaner, if enabled, makes the same call once the RDD has been garbage collected.
    cleaner = sc._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData
    register_scope_cleanup(lambda: cleaner.cleanCheckpoint(sc._jsc.sc(), rdd_id))
    return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics, so downstream
    joins can tell whether it is safe to broadcast.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, or the worst case if unknown."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths allocated by scratch_path() within the innermost discarding_scratch() block.
_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("made")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of ``spark.checkpoint.dir``."""
    path = f"{_get_checkpoint_root(spark)}/bincard-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    _scratch_paths.get([]).append((spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the table has a known size,
    so downstream joins choose between broadcast and shuffle from the actual size rather than an estimate.
    """
    return _stored(df, scratch_path(df.sparkSession, "step"))


def materialize_with_counts(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Like :func:`materialize`, but also count the rows matching each condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, array(*map(count_if, conditions)).alias("counts"))
    )
    return materialized_df, *observation.get["counts"]


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete only the scratch tables created within this block.

    Use this for work that writes its result to storage. A DataFrame that outlives the block may still
    depend on the deleted tables.
    """
    paths: list[tuple[SparkSession, str]] = []
    token = _scratch_paths.set(paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for spark, path in paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate files.

    Scratch tables are deleted when the step ends, and shuffle files as soon as each job finishes.
    Peak disk usage for a chain of such steps is that of the largest step, rather than their sum.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession, "step")
        with discarding_scratch(), _shuffle_cleanup_enabled(df.sparkSession):
            return _stored(step(df, *args, **kwargs), path)

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bincard-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")

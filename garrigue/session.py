"""Spark session setup and shared storage for intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from garrigue.sources.files import ScratchFolder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

_SCRATCH: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("garrigue")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    if not _configured_folder(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="garrigue-"))
    return _configured_folder(spark).rstrip("/")


def _configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in shared storage and read it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also enables column
    pruning and gives the planner accurate size statistics for broadcast joins. The table is deleted
    when the enclosing ``scratch_space`` exits, or at application exit if there is none.
    """
    return _write_and_reload(df, _SCRATCH.get())


@contextmanager
def scratch_space(
    spark: SparkSession, out_dir: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables created by ``materialize`` within this context on exit.

    Tables are stored under the checkpoint directory, or ``out_dir`` if none is configured. Yields a
    function that materializes a result in the outer scope so that it remains available after exit.
    """
    outer_scratch = _SCRATCH.get()
    parent_dir = (
        outer_scratch.path
        if outer_scratch
        else _configured_folder(spark) or out_dir or get_checkpoint_dir(spark)
    )
    scratch = ScratchFolder(spark, parent_dir)
    token = _SCRATCH.set(scratch)
    try:
        yield lambda df: _write_and_reload(df, outer_scratch)
    finally:
        _SCRATCH.reset(token)
        scratch.remove()


def _write_and_reload(df: DataFrame, scratch: ScratchFolder | None) -> DataFrame:
    spark = df.sparkSession
    table_dir = ScratchFolder(
        spark, scratch.path if scratch else get_checkpoint_dir(spark)
    )
    df.write.parquet(table_dir.path)
    if scratch is None:
        table_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(table_dir.path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in parallel threads to make use of idle cores.

    Returns the results in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

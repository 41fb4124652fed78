"""Session helpers: a configured session and the shared folder jobs write into."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


def build_session(master: str | None = None, app_name: str = "tabquant",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew handling switched on.

    ``master`` is left to ``spark-submit`` when None. Adaptive execution picks
    broadcast or sort-merge joins from runtime sizes, coalesces small shuffle
    partitions and splits skewed ones, so no job hard-codes a join strategy.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_settings(input_bytes: int, total_cores: int,
                     split_bytes: int = 512 * 1024 * 1024,
                     shuffle_target_bytes: int = 256 * 1024 * 1024,
                     shuffled_share: float = 0.25, max_partitions: int = 65_536) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of Parquet on ``total_cores`` cores.

    * Scan splits of ``split_bytes`` keep each task's input bounded (100 TB
      gives about 200,000 scan tasks of 512 MiB).
    * The initial shuffle partition count keeps a shuffle of ``shuffled_share``
      of the input (what remains after column pruning and map-side combining)
      under ``shuffle_target_bytes`` per partition, with at least three waves
      of the cores and at most ``max_partitions`` (beyond that the map output
      bookkeeping grows faster than it helps); adaptive execution then
      coalesces small partitions toward that size and splits skewed ones.
    * Streaming state lives in RocksDB, on local disk with checkpointed
      snapshots, instead of executor memory.
    """
    needed = -(-int(input_bytes * shuffled_share) // shuffle_target_bytes)
    partitions = min(max(3 * total_cores, needed), max_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_target_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Each run gets its own folder, so a returned lazy DataFrame that reads from it
    stays valid for as long as the folder is kept.
    """
    return f"{shared_folder(spark)}/tabquant-work/{job}-{uuid.uuid4().hex[:12]}"


def run_concurrently(actions: Sequence[Callable[[], T]], parallelism: int = 4) -> list[T]:
    """Run independent Spark actions (writes, fits) as concurrent jobs; results in order.

    Spark schedules jobs submitted from several threads side by side, so
    independent steps share the cluster instead of waiting for each other.
    An error in any action is raised after all have finished.
    """
    if parallelism <= 1 or len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]

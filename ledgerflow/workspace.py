"""Where jobs put the folders they create.

Every job that writes files (topics, landing zones, curated tables, streaming
checkpoints) takes its folder as an argument. When a caller does not name one,
a fresh folder is made under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor can read it and a lost
executor does not lose it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh local folder is set as the
    checkpoint folder (the single machine is then the whole cluster). On a
    cluster with no setting an error is raised: a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in two partitions for each core, or fewer if the session has fewer.

    Every micro-batch loads and commits each state partition as files of its own, which takes longer than
    small state takes to update. A query copies the setting when it starts, and its checkpoint keeps the number.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)

"""Helpers that materialise intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.kerbside.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Logical plan nodes for narrow transformations, which need no shuffle or Python worker.
_NARROW_PLAN_NODES = ("Project", "Filter", "Generate", "Union")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="kerbside-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, preserving partitioning and row order."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, *aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute named SQL aggregates over it in the same pass."""
    observation = Observation()
    return (
        checkpoint(frame.observe(observation, *map(expr, aggregates))),
        observation.get,
    )


def as_table(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a scratch Parquet table and read it back.

    Use this in iterative algorithms: a checkpoint inherits its plan's size estimate, which compounds
    with each iteration, whereas a table resets the estimate to its actual size.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class SizedFrame:
    """A materialised DataFrame with a measured, rather than estimated, size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within ``spark.kerbside.broadcastLimitBytes`` and broadcast joins are enabled."""
        conf = self.frame.sparkSession.conf
        limit_bytes = int(
            conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        )
        return self.size_bytes <= limit_bytes and not conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if ``fits_broadcast`` is true."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame


def materialise_with_size(frame: DataFrame) -> SizedFrame:
    """Materialise a DataFrame for cheap reuse and measure its row count and size in bytes.

    If ``is_materialised`` is true it is reused as is. Otherwise it is checkpointed and measured in one pass.
    """
    row_size_exprs = [f"{8 * (len(frame.columns) + 1)}L"] + [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in frame.schema
        if isinstance(field.dataType, (StringType, BinaryType))
        or not isinstance(field.dataType, AtomicType)
    ]
    aggregates = "count(1) AS rows", f"sum({' + '.join(row_size_exprs)}) AS bytes"
    if is_materialised(frame):
        metrics = frame.selectExpr(*aggregates).collect()[0]
    else:
        frame, metrics = checkpoint_with_metrics(frame, *aggregates)
    return SizedFrame(frame, metrics["rows"], metrics["bytes"] or 0)


def is_materialised(frame: DataFrame) -> bool:
    """Return whether the plan has only deterministic narrow transformations over Parquet or checkpoints."""
    plan = frame._jdf.queryExecution().optimizedPlan()
    if not plan.deterministic():
        return False
    stack = [plan]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if node_name in _NARROW_PLAN_NODES and node.subqueries().isEmpty():
            children = node.children()
            stack += map(children.apply, range(children.size()))
        elif not (
            (node_name == "LogicalRDD" and node.rdd().isCheckpointed())
            or (
                node_name == "LogicalRelation"
                and node.relation().toString() == "parquet"
            )
        ):
            return False
    return True

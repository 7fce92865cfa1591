"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: ANSI semantics, runtime re-planning
# with skew splitting, and UTC rendering of instants.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Target size of one shuffle partition.  Adaptive execution merges smaller
# ones but never splits a large one (outside skewed joins), so the initial
# number of shuffle partitions has to grow with the input.
TARGET_PARTITION_BYTES = 512 * 1024 * 1024


def shuffle_partitions(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partitions for an input of ``input_bytes`` (the first shuffle
    carries roughly the scanned columns of the bars)."""
    return max(minimum, -(-input_bytes // target_bytes))


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Settings sized for an input volume: enough shuffle partitions that each
    fits an executor's memory, and the same target for adaptive merging."""
    n = shuffle_partitions(input_bytes)
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }


def build_session(
    master: str | None = None, app_name: str = "marketprep", input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """A session with the recommended settings, sized for ``input_bytes`` when given;
    extra settings override both."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes) if input_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and the session runs in local mode, a fresh folder is
    made and registered as the checkpoint folder; on a cluster an unset
    folder is an error, because a machine-local folder would be lost with the
    executor that wrote it.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # Registering the folder makes DataFrame.checkpoint() write there too.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketprep-"))
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, job: str, base: str) -> str:
    """The folder in which a stream job keeps its progress and tables for the input folder ``base``.

    It is the same at every call, so that a job goes on where it stopped.
    """
    return f"{shared_dir(spark)}/streams/{job}-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"

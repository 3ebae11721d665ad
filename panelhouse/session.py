"""Session helpers: where durable intermediate state lives.

Everything the library persists between stages (warehouse versions, staged
wide tables, stream checkpoints) goes under the cluster's shared checkpoint
folder, read from the session (``spark.checkpoint.dir``).  The library never
invents a machine-local folder; callers that run without a configured
checkpoint folder (local tests) must set one first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for durable intermediate state.

    The configured ``spark.checkpoint.dir`` wins; otherwise the folder set at
    run time with ``SparkContext.setCheckpointDir``.  Raises if neither is set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    runtime = sc.getCheckpointDir()
    if runtime:
        return runtime.rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set: configure a shared folder that all "
        "executors can reach before building the warehouse"
    )


RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Survey rows are the large input; keep scan splits near 128 MB.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}

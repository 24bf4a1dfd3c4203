"""Session settings the jobs rely on.

The jobs take the caller's session as it is. Two things are read from it:

* ``spark.checkpoint.dir`` - shared storage where lineage is cut (dense ids,
  iterative passes).  A cluster must name it.  Only a session on one machine may
  leave it unset; a folder beneath the SQL warehouse then serves.
* adaptive execution - the skewed joins (a hot price or model) rely on AQE's
  skew-join splitting and runtime broadcast decisions; ``recommended_conf``
  lists the settings a deployment should carry.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Settings for a production session; tests use the same with fewer partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    Uses ``spark.checkpoint.dir``.  Where it is unset, a session on one machine
    gets a ``_checkpoints`` folder under ``spark.sql.warehouse.dir``; on a cluster
    that folder may be local to the driver, so the call fails instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except PySparkException:
        # a remote (Spark Connect) session: the server applies its own setting
        return configured or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df):
    """Store ``df`` in the checkpoint folder and return a frame reading it back.

    Used where one result feeds several branches of a plan (Spark does not
    reuse a shuffle whose branches prune different columns), so upstream work
    such as cleaning runs once, as a stored layer would.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as a Parquet table in the checkpoint folder and return its reader.

    Unlike ``checkpoint()``, which evaluates a plan once to run it and again to
    save it, this runs the plan once.  The table stays on shared storage, so a
    lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

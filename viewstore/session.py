"""Where jobs put the intermediate data they create.

Jobs that cut lineage or stage a copy write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder: on a cluster that setting must point at shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a ``local[...]`` session, whose one machine is
    the whole cluster, gets a temporary folder when neither is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running this job"
            )
        root = tempfile.mkdtemp(prefix="viewstore-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

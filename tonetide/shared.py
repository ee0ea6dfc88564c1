"""Where jobs keep the tables and streaming state they write.

On a cluster every executor must see these folders, so they live under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; jobs never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

LIBRARY_FOLDER = "tonetide"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when it is unset."""
    try:
        path = spark.sparkContext.getCheckpointDir()
    except NotImplementedError:
        # A remote session has no context; the setting alone names the folder.
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables or "
            "streaming state need a folder that every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job under the shared folder.

    With ``key`` the folder is stable for that key (so a rerun over the same
    input finds and replaces its earlier output); without it the folder is
    new for every call.
    """
    leaf = (
        hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
        if key is not None
        else uuid.uuid4().hex
    )
    return f"{shared_dir(spark)}/{LIBRARY_FOLDER}/{job}/{leaf}"

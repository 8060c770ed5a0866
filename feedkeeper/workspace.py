"""Where jobs keep the state they write: stream checkpoints, trackers, reject tables.

On a cluster this must be shared storage, so it comes from the session's
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="feedkeeper-state-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(
        "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, S3, ...) "
        "so that stream checkpoints and trackers survive executor loss"
    )


def safe_name(name: str) -> str:
    """A path segment for a topic id or job name, a different one for every name.

    Characters other than letters, digits, ``.``, ``_`` and ``-`` are written as their code between ``~``.
    """
    cleaned = re.sub(r"[^A-Za-z0-9._-]", lambda c: f"~{ord(c[0]):x}~", name)
    if not cleaned or cleaned in {".", ".."}:
        raise ValueError(f"cannot make a path segment of {name!r}")
    return cleaned


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared state root."""
    return f"{state_root(spark)}/runs/{safe_name(job)}-{uuid.uuid4().hex[:12]}"

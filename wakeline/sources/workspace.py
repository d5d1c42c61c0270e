"""Where jobs land their tables, layers and stream checkpoints.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder of its own; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's checkpoint setting."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root and not spark.sparkContext.getCheckpointDir():
        # Set on the session after the context started: let DataFrame.checkpoint() use it too.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach (HDFS, object store)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
        # Spark makes a folder of its own in there and names that one from now on.
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: object) -> str:
    """A stable folder for one job over one input, so a rerun replaces its own output.

    The key includes the package version, so a stream checkpoint written by a
    release with another state layout is never resumed by this one.
    """
    from wakeline import __version__

    key = f"{__version__}|{str(source).rstrip('/')}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/wakeline/{job}-{digest}"


def on_workers(spark: SparkSession) -> SparkSession:
    """Send this package to the session's Python workers, unless they have it on their path anyway."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    context = spark.sparkContext
    on_path = root in os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if not on_path and not any(name.startswith("wakeline-package") for name in context._python_includes):
        archive = os.path.join(tempfile.mkdtemp(), "wakeline-package")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "wakeline"))
    return spark

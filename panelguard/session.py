"""Session helpers: a local session for tests and shared folders for state.

Everything that must survive the loss of an executor (lineage cuts, written
intermediate tables, exported results) goes below the session's checkpoint
folder, ``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "panelguard") -> SparkSession:
    """A local session tuned for small tables, as used by tests and examples."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it only where unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    wins. Only a local session with no setting gets a fresh temporary folder,
    because a machine-local folder is useless once tasks run elsewhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelguard-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for lineage cuts"
        )
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for a job's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per context.

    Functions run by ``mapInPandas`` are pickled by reference to their
    module, so executors must be able to import the package. A zip of the
    package is added with ``addPyFile``, which Spark copies to every node.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_panelguard_zip", None):
        return
    import panelguard

    root = os.path.dirname(os.path.abspath(panelguard.__file__))
    fd, path = tempfile.mkstemp(prefix="panelguard-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._panelguard_zip = path

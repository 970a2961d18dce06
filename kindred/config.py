"""Session-level settings shared by the jobs.

Jobs that store tables put them under a *workspace*: a fresh folder below the shared
checkpoint folder that the cluster names in ``spark.checkpoint.dir``.  The same folder is used
for ``DataFrame.checkpoint`` when an iterative job cuts its lineage.  Only when the session has
no checkpoint folder at all (a local test session) is one created here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Vector width of the stored remote-model embeddings.
STORED_DIM = 64
# Vector width of the offline hashed embedder.
HASHED_DIM = 1024
# Model names of the stored remote embeddings.
MODEL_A = "embed-a"
MODEL_B = "embed-b"
# Name recorded with a corpus built by the offline embedder.
HASHED_MODEL_NAME = "hashed-1024"
# Name recorded with a corpus built by the IDF-weighted offline embedder.
IDF_MODEL_NAME = "hashed-idf-1024"
# Results per search request.
DEFAULT_K = 5
# Decimal places of the distance used for ranking; ties then go to the smaller id.
RANK_DECIMALS = 9


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="kindred-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for the tables of one job run."""
    root = checkpoint_root(spark)
    return f"{root}/kindred/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one exported table inside a data folder (``<dir>/<table>.parquet``)."""
    return os.path.join(data_dir, f"{table}.parquet")


def table_glob(data_dir: str, table: str) -> str:
    """The path of one exported table as a pattern that matches nothing else; a stream reads a single file only
    through a pattern."""
    return table_path(data_dir, table)[:-1] + "[t]"

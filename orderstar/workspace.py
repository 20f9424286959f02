"""Where jobs keep their tables: below the shared folder named by ``spark.checkpoint.dir``.

On a cluster this setting names a folder every executor can reach; jobs read it from the
session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from orderstar.sources import fs


def storage_root(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/orderstar``, or below the context's checkpoint folder when
    that was set with ``SparkContext.setCheckpointDir`` instead."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/") + "/orderstar"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (runs never share state by accident)."""
    return f"{storage_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def folder_root(spark: SparkSession, kind: str, folder: str) -> str:
    """The lasting place of what is derived from one folder of exports."""
    return f"{storage_root(spark)}/{kind}/{hashlib.sha1(fs.qualify(spark, folder).encode()).hexdigest()[:16]}"


def input_fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """Hash of the inputs' sizes, file counts and modification times plus parameters; it names
    a delivery, so that the same one is not loaded twice."""
    h = hashlib.sha1()
    for p in paths:
        h.update(f"{p.rsplit('/', 1)[-1]}|{fs.summary(spark, p)}\n".encode())
    for p in params:
        h.update(repr(p).encode())
    return h.hexdigest()[:16]

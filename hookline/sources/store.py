"""Versioned table store: write completely, then publish; never overwrite in place.

A stored artifact lives in ``<root>/v-<time>-<id>/``. A version becomes
visible only after every file is written and a ``_COMPLETE`` marker is
added, so a reader never sees a half-written table and a failed rebuild
leaves the previous version in use. The newest complete version wins.
Nothing is deleted: older versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from hookline.session import HadoopFS

MARKER = "_COMPLETE"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version below ``root``, or None."""
    fs = HadoopFS(spark, root)
    versions = sorted(d for d in fs.list_dirs(root) if d.startswith("v-"))
    for name in reversed(versions):
        path = f"{root}/{name}"
        if fs.exists(f"{path}/{MARKER}"):
            return path
    return None


def new_version(root: str) -> str:
    """A fresh, unpublished version folder name below ``root``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/v-{stamp}-{int(time.time() * 1000) % 1000:03d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str, note: str = "") -> None:
    """Mark a fully written version as complete."""
    HadoopFS(spark, version).touch(f"{version}/{MARKER}", note)


def is_complete(spark: SparkSession, version: str) -> bool:
    return HadoopFS(spark, version).exists(f"{version}/{MARKER}")

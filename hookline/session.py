"""Session helpers: shared work folder, checkpoint folder and Hadoop file access.

Jobs that materialise tables (the cleaned corpus, fitted features, trained
models, streaming sinks) write below one shared folder. On a cluster that is
the folder named by ``spark.checkpoint.dir``, which every executor can reach.
A local-mode session without that setting gets a private temporary folder,
which is only acceptable because driver and executors share the machine.
"""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_LOCAL_DIRS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    return None


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables this library materialises.

    The folder is keyed by the library version, so artifacts and stream
    checkpoints written by another release are never reused.
    """
    from hookline import __version__

    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return f"{configured.rstrip('/')}/hookline/{__version__}"
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _LOCAL_DIRS:
            _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="hookline-")
        return _LOCAL_DIRS[app]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder when there is one, else persist.

    Used before iterative work so that a lost executor re-reads a stored
    table rather than replaying the whole plan.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return df.persist()


class HadoopFS:
    """Minimal file operations through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isDirectory()]

    def touch(self, path: str, content: str = "") -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(content.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def fingerprint(self, path: str) -> str:
        """Name, size and modification time of a file or of all files below a folder."""
        status = self._fs.getFileStatus(self._p(path))
        if not status.isDirectory():
            return f"{path}:{status.getLen()}:{status.getModificationTime()}"
        parts = [path]
        files = self._fs.listFiles(self._p(path), True)
        while files.hasNext():
            s = files.next()
            parts.append(f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}")
        return "|".join(sorted(parts))

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._p(path)).isDirectory())

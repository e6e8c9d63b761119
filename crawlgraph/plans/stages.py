"""Versioned stage tables of a collection, on any Hadoop-compatible file system.

Each write of a stage goes to a new folder ``<root>/<stage>/<run id>/``. Only
after Spark has committed it is a small manifest ``<root>/<stage>/_versions/
<run id>.json`` created; readers take the newest manifest. So a stage is
replaced only after a complete write, a stopped build leaves the previous
version current, and nothing written by an earlier run is ever deleted (old
versions are left for a retention policy to remove).

The manifest records the versions or file fingerprints of the stage's inputs,
which lets a build skip stages whose inputs did not change.
"""

from __future__ import annotations

import json
import re
import threading
import time
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from crawlgraph.session import new_run_id


#: A build that has not renewed its lock for this long counts as dead.
LOCK_SECONDS = 900


class BuildLockedError(RuntimeError):
    """Another build of the same collection holds the lock."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file (never replaces an existing one)."""
    fs, p = _jvm_fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def input_fingerprint(df: DataFrame) -> list:
    """Names, sizes and modification times of the files a frame reads."""
    spark = df.sparkSession
    out = []
    for f in sorted(df.inputFiles()):
        fs, p = _jvm_fs(spark, f)
        st = fs.getFileStatus(p)
        out.append([f, int(st.getLen()), int(st.getModificationTime())])
    return out


@dataclass
class StageVersion:
    name: str
    version: str
    path: str
    inputs: dict


def _number(name: str) -> int:
    """The number that a manifest's name starts with; the greatest one is current."""
    digits = re.match(r"\d+", name)
    return int(digits[0]) if digits else 0


class StageStore:
    """Stage tables of one collection under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lock_seconds: float = LOCK_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lock_seconds = lock_seconds
        self._held: dict[str, threading.Event] = {}

    def _manifests(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def current(self, name: str) -> StageVersion | None:
        names = [n for n in list_names(self.spark, self._manifests(name)) if n.endswith(".json")]
        if not names:
            return None
        meta = json.loads(read_text(self.spark, f"{self._manifests(name)}/{max(names, key=_number)}"))
        return StageVersion(name, meta["version"], meta["path"], meta.get("inputs", {}))

    def is_current(self, name: str, inputs: dict) -> bool:
        cur = self.current(name)
        return cur is not None and cur.inputs == inputs

    def write(self, name: str, df: DataFrame, inputs: dict | None = None,
              partition_by: list[str] | None = None, sort_within: list[str] | None = None,
              fmt: str = "parquet") -> StageVersion:
        """Write ``df`` as a new version of stage ``name`` and make it current."""
        version = new_run_id()
        path = f"{self.root}/{name}/{version}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return self.publish(name, version, path, inputs or {})

    def publish(self, name: str, version: str, path: str, inputs: dict) -> StageVersion:
        """Make an already written folder the current version of a stage."""
        meta = {"version": version, "path": path, "inputs": inputs}
        folder = self._manifests(name)
        number = 1 + max(map(_number, list_names(self.spark, folder)), default=0)
        fs, _ = _jvm_fs(self.spark, folder)
        while not fs.createNewFile(_jvm_fs(self.spark, f"{folder}/{number}.claim")[1]):
            number += 1                                  # another writer published meanwhile
        write_text(self.spark, f"{folder}/{number}-{version}.json", json.dumps(meta, sort_keys=True))
        return StageVersion(name, version, path, inputs)

    def read_version(self, name: str, version: str) -> DataFrame:
        """A stage as an earlier :meth:`write` left it."""
        return self.spark.read.parquet(f"{self.root}/{name}/{version}")

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise FileNotFoundError(f"stage {name!r} has not been written under {self.root}")
        return self.spark.read.format(fmt).load(cur.path)

    def new_path(self, name: str) -> tuple[str, str]:
        """A fresh (version, folder) for a stage written by other means."""
        version = new_run_id()
        return version, f"{self.root}/{name}/{version}"

    # -- build lock --------------------------------------------------------

    def acquire_lock(self) -> str:
        """Take the collection's build lock; refuse if another build holds it.

        Locks are numbered files. The newest one holds until its build marks it done
        or has not renewed it for ``lock_seconds``, as after a killed driver; then
        whoever creates the next number first has the lock.
        """
        folder = f"{self.root}/_builds"
        names = list_names(self.spark, folder)
        number = max(map(_number, names), default=0)
        if number and f"{number}.done" not in names and self._age(f"{folder}/{number}.lock") < self.lock_seconds:
            raise BuildLockedError(f"a build of {self.root} is already running (lock {folder}/{number}.lock)")
        lock = f"{folder}/{number + 1}.lock"
        fs, p = _jvm_fs(self.spark, lock)
        if not fs.createNewFile(p):
            raise BuildLockedError(f"another build of {self.root} has just started (lock {lock})")
        ended = self._held[lock] = threading.Event()
        threading.Thread(target=self._renew, args=(lock, ended), daemon=True).start()
        return lock

    def release_lock(self, lock: str) -> None:
        """Mark the build that took this lock as done."""
        self._held.pop(lock).set()
        write_text(self.spark, lock.removesuffix(".lock") + ".done", "")

    def _age(self, path: str) -> float:
        fs, p = _jvm_fs(self.spark, path)
        return time.time() - fs.getFileStatus(p).getModificationTime() / 1000

    def _renew(self, lock: str, ended: threading.Event) -> None:
        while not ended.wait(self.lock_seconds / 10):
            try:
                fs, p = _jvm_fs(self.spark, lock)
                fs.create(p, True).close()
            except Py4JError:                            # storage may answer again before the lock is too old
                continue

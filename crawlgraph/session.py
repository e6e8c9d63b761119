"""Session helpers shared by jobs: configuration, work folders and size checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session settings the jobs rely on. AQE re-plans joins at run time, splits
#: skewed partitions (hot digests, popular targets) and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: Setting naming the folder where jobs keep stage tables and stream state.
WORK_DIR_CONF = "spark.crawlgraph.workDir"


def build_session(master: str = "local[*]", app_name: str = "crawlgraph",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises on a cluster where it is unset: lineage cuts must land on storage
    every executor can read, never on a machine-local folder. In local mode
    (tests) an unset folder is replaced by a new temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                               "checkpoints and stage tables")
        # Local mode only: the one machine is the whole cluster.
        import tempfile
        path = tempfile.mkdtemp(prefix="crawlgraph-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Folder for stage tables and stream state: ``spark.crawlgraph.workDir``,
    else a ``crawlgraph`` folder under the checkpoint folder (fixed for the session)."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        path = checkpoint_dir(spark) + "/crawlgraph"
        spark.conf.set(WORK_DIR_CONF, path)
    return path.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run's output folders."""
    import time
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def row_bound(df: DataFrame, limit: int) -> int | None:
    """Return the row count of ``df`` if it is at most ``limit``, else ``None``.

    Counts at most ``limit + 1`` rows, so the check stays cheap however large
    ``df`` is.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the join falls back to a
    shuffle (AQE may still pick a broadcast from runtime statistics).
    """
    return F.broadcast(df) if row_bound(df, max_rows) is not None else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so a lost executor recomputes from the last
    checkpoint instead of the first iteration. Requires ``spark.checkpoint.dir``.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "passes", session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back, in another ``session`` if one is given.

    For loops that join each pass with itself: a checkpoint keeps Spark's estimate of
    the size, which such joins square until planning takes longer than the work. The
    written files have a known size.
    """
    path = f"{work_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


_SHIPPED_CONF = "spark.crawlgraph.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make ``crawlgraph`` importable in Python workers (once per SparkContext).

    Jobs that run Python per record (archive parsing, near-duplicate
    verification, stateful streams) call this; the package is zipped and
    added with ``addPyFile`` so executors receive it from the driver.
    """
    import tempfile
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    app = sc.applicationId
    if spark.conf.get(_SHIPPED_CONF, None) == app:
        return
    root = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="crawlgraph-pkg-")) / "crawlgraph.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in root.rglob("*.py"):
            zf.write(path, Path("crawlgraph") / path.relative_to(root))
        for path in root.rglob("*.sql"):
            zf.write(path, Path("crawlgraph") / path.relative_to(root))
    sc.addPyFile(str(target))
    spark.conf.set(_SHIPPED_CONF, app)


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session on the same cluster with some settings of its own, for jobs that write their result."""
    ship_package(spark)
    other = spark.newSession()
    for key in (_SHIPPED_CONF, WORK_DIR_CONF, "spark.sql.shuffle.partitions", *RECOMMENDED_CONF):
        value = spark.conf.get(key, None)
        if value is not None:
            other.conf.set(key, value)
    for key, value in settings.items():
        other.conf.set(key, value)
    return other

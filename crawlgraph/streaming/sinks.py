"""Sources and fault-tolerant sinks for the collection's streaming jobs.

Two sink shapes cover every stream:

* :func:`run_upserts` - aggregations kept current. Each micro-batch writes only
  the keys that it changed, and readers take the newest row of each key. Now and
  then the changes are merged into a stage (see :mod:`crawlgraph.plans.stages`),
  so that a reader never meets more than a fixed number of batches.
* :func:`run_append_batches` - row streams. Each micro-batch goes to its own
  folder ``batch=<id>-<attempt>``; a batch id that already has a committed
  folder is skipped on replay, and readers take one committed folder per
  batch id, so every input row lands exactly once.

Queries run with ``trigger(availableNow=True)``: they take in everything
delivered so far and stop, and the checkpoint lets the next run resume.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crawlgraph.plans.stages import StageStore, is_directory, list_names, path_exists

_BATCH_DIR = re.compile(r"^batch=(\d+)-([0-9a-f]+)$")


def stream_table(spark: SparkSession, folder: str, schema: StructType, name_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (matching ``name_glob``) as a stream.

    No file is too old to be read: one that arrives late with an old
    modification time is taken in like any other.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_named_table(spark: SparkSession, base: str, name: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<base>/<name>.parquet`` as a stream: the files arriving in it
    when it is a folder, or the single file when it is one."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return stream_table(spark, path, schema, "*.parquet", max_files_per_trigger)
    return stream_table(spark, base, schema, f"{name}.parquet", max_files_per_trigger)


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed folder per batch id (the first attempt in name order)."""
    out: dict[int, str] = {}
    for name in list_names(spark, root):
        m = _BATCH_DIR.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.setdefault(int(m.group(1)), f"{root}/{name}")
    return out


def append_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch exactly once under ``root``."""
    spark = batch.sparkSession
    if int(batch_id) in committed_batches(spark, root):
        return
    path = f"{root}/batch={int(batch_id):012d}-{uuid.uuid4().hex[:12]}"
    batch.write.mode("errorifexists").parquet(path)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows appended under ``root`` (one committed folder per batch id)."""
    paths = [p for _, p in sorted(committed_batches(spark, root).items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run_append_batches(df: DataFrame, root: str, checkpoint: str, transform=None) -> None:
    """Run a row stream until drained, appending each micro-batch exactly once.

    ``transform(batch, batch_id)`` may replace the simple append, for sinks that
    write several tables per batch (each through :func:`append_batch`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            transform(batch, batch_id)
        else:
            append_batch(batch, batch_id, root)

    (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


#: Batches of changes that are read one by one before they are merged.
MERGE_AFTER = 50

#: Column with the batch that a row comes from.
_BATCH = "_batch"


def run_upserts(df: DataFrame, keys: list[str], store: StageStore, name: str, checkpoint: str,
                merge_after: int = MERGE_AFTER) -> DataFrame:
    """Run a streaming aggregation until the input is drained; return its whole current result.

    ``df`` has one row for each value of ``keys``. A batch replayed after a crash
    finds its rows written and adds nothing.
    """
    root = f"{store.root}/{name}_changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn(_BATCH, F.lit(int(batch_id)).cast("long")), batch_id, root)
        if len(_changes(store, name, root)) >= merge_after:
            store.write(name, _newest_rows(store, name, root, keys, df.schema), inputs={"batch": int(batch_id)})

    (df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return _newest_rows(store, name, root, keys, df.schema).drop(_BATCH)


def _changes(store: StageStore, name: str, root: str) -> list[str]:
    """Folders of the batches that are not merged yet."""
    merged = store.current(name)
    last = merged.inputs["batch"] if merged else -1
    return [path for batch, path in sorted(committed_batches(store.spark, root).items()) if batch > last]


def _newest_rows(store: StageStore, name: str, root: str, keys: list[str], schema: StructType) -> DataFrame:
    merged = store.current(name)
    paths = ([merged.path] if merged else []) + _changes(store, name, root)
    stored = StructType([*schema.fields, StructField(_BATCH, LongType())])
    if not paths:
        return store.spark.createDataFrame([], stored)
    rows = store.spark.read.schema(stored).parquet(*paths)
    if len(paths) == 1:
        return rows                                      # a batch holds each key once
    others = [field.name for field in schema.fields if field.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others, _BATCH), _BATCH).alias("_row"))
    return newest.select(*keys, "_row.*").select(*stored.names)

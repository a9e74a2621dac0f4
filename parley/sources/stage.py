"""Write-once stage tables in the cluster's shared folder.

Model calls are costly and repeatable runs must not duplicate output, so every
stage writes its result *once per run key*:

* a target folder ``<table>/run=<key>`` is written by one attempt into
  ``attempt=<uuid>``; Spark's ``_SUCCESS`` marker commits the attempt;
* a second run with the same key finds the committed attempt and writes
  nothing, so re-running a job never adds a second copy;
* a crashed attempt leaves an uncommitted folder that readers ignore.

Nothing is ever deleted or overwritten. The shared root is the folder the
cluster names in ``spark.checkpoint.dir``; it must be on shared storage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from parley.sources.tables import table_path


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stage jobs")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder holding the stage tables of ``job`` under the shared root."""
    return f"{shared_root(spark)}/parley/{job}"


FORMAT = 2
"""Version of what stage tables hold. Raise it when a change makes stored output wrong; other edits keep it."""


def run_key(*parts: object) -> str:
    """Deterministic key for a run from its inputs and parameters."""
    return hashlib.sha1("\x1f".join(map(str, (FORMAT, *parts))).encode()).hexdigest()[:16]


def inputs(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    """What the files of ``tables`` are now: changes when one is added, replaced or removed.

    Only the file system's listing is read. Other tables in the folder don't matter.
    """
    seen = []
    for name in tables:
        p, fs = _fs(spark, table_path(tables_dir, name))
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return f"{tables_dir}:{hashlib.sha1(chr(10).join(sorted(seen)).encode()).hexdigest()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed_attempt(spark: SparkSession, target: str) -> str | None:
    """The committed attempt folder of ``target``, or None."""
    p, fs = _fs(spark, target)
    if not fs.exists(p):
        return None
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("attempt=")
    )
    for name in names:
        if exists(spark, f"{target}/{name}/_SUCCESS"):
            return f"{target}/{name}"
    return None


def committed_tries(spark: SparkSession, target: str) -> int:
    """The number of the last ``try=<n>`` folder under ``target`` with committed output, 0 if there is none."""
    p, fs = _fs(spark, f"{target}/try=*/attempt=*/_SUCCESS")
    return max((int(s.getPath().getParent().getParent().getName()[4:]) for s in fs.globStatus(p) or []), default=0)


def write_once(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` under ``target`` unless a committed attempt exists; return its folder."""
    spark = df.sparkSession
    done = committed_attempt(spark, target)
    if done:
        return done
    path = f"{target}/attempt={uuid.uuid4().hex}"
    w = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_once(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the committed attempt of ``target``."""
    path = committed_attempt(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed output under {target}")
    return spark.read.format(fmt).load(path)


def read_all(spark: SparkSession, targets: str, schema: str) -> DataFrame:
    """The committed rows of all targets that the pattern ``targets`` names; none gives an empty table."""
    p, fs = _fs(spark, f"{targets}/attempt=*/_SUCCESS")
    paths = [s.getPath().getParent().toString() for s in fs.globStatus(p) or []]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema).limit(0)  # a limit of 0 tells Spark that joins with it need no work


def read_written(df: DataFrame, path: str) -> DataFrame:
    """Read back what ``df`` wrote to ``path``, with its schema (an empty write has no files)."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(spark: SparkSession, target: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """The committed output at ``target``, or ``build()`` written there once.

    ``build`` is called only when nothing is committed, so costly work (model
    calls) behind it never runs again for finished output. An empty output
    leaves no data files; it is rebuilt for its schema, which costs nothing
    as its input was empty too.
    """
    from pyspark.errors import AnalysisException

    done = committed_attempt(spark, target)
    if done:
        try:
            return spark.read.parquet(done)
        except AnalysisException:
            pass
    df = build()
    return read_written(df, write_once(df, target, partition_by=partition_by))


def publish(df: DataFrame, job: str, table: str, key: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as ``table`` of ``job`` for run ``key``; return the stored rows."""
    spark = df.sparkSession
    path = write_once(df, f"{job_dir(spark, job)}/{table}/run={key}", partition_by=partition_by)
    return read_written(df, path)


def _latest_committed(spark: SparkSession, table_dir: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, table_dir)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/run=*/attempt=*/_SUCCESS"))
    if not found:
        return None
    best = max(found, key=lambda s: (s.getModificationTime(), s.getPath().toString()))
    return best.getPath().getParent().toString()


def merge_into(table_dir: str, updates: DataFrame, input_key: str, merge) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``table_dir``; return the merged state.

    ``merge(state_or_None, updates)`` builds the new state. The result is
    written once as a new snapshot; the newest committed snapshot is the
    table. Applying the same ``input_key`` again finds its snapshot and
    changes nothing, so a retried merge is harmless.
    """
    spark = updates.sparkSession
    target = f"{table_dir}/run={input_key}"
    done = committed_attempt(spark, target)
    if done:
        return spark.read.parquet(done)
    prior = _latest_committed(spark, table_dir)
    state = spark.read.parquet(prior) if prior else None
    merged = merge(state, updates)
    return read_written(merged, write_once(merged, target))

"""Session helpers: the shared checkpoint folder and durable intermediates."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


WORK_DIR_CONF = "listenchurn.workDir"


def shared_dir(spark: SparkSession) -> str:
    """The folder for stable outputs: landing state, checkpoints of streams, memoised tables.

    In order: the session setting `listenchurn.workDir`, `spark.checkpoint.dir`,
    the SparkContext's checkpoint folder. Only a local session without any of
    them gets a fresh folder of its own; a cluster session must name a shared
    folder, since executors can be lost at any time.
    """
    sc = spark.sparkContext
    for value in (spark.conf.get(WORK_DIR_CONF, None), spark.conf.get("spark.checkpoint.dir", None),
                  sc.getConf().get("spark.checkpoint.dir", None), sc.getCheckpointDir()):
        if value:
            return value
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listenchurn-ckpt-"))
    return sc.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint folder, set inside the shared folder when missing."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for outputs of a job."""
    base = shared_dir(spark)
    return "/".join([base.rstrip("/"), "listenchurn", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused output path under the shared folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def write_rejects(spark: SparkSession, job: str, rejects: DataFrame) -> None:
    """Keep what a job rejected beside its result: each run adds a table in `rejects/<job>` of the shared folder."""
    rejects.write.parquet(fresh_path(spark, "rejects", job))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of the files under `paths`."""
    import hashlib
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:absent".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        h.update("\n".join(sorted(entries)).encode())
    return h.hexdigest()[:16]


def generation(spark: SparkSession, name: str, patterns: list[str]) -> str:
    """A suffix for what streams derive from the files that match `patterns`; it changes when one is replaced or removed.

    A stream never reads a file name again, so outputs of replaced files have
    to start anew. New files keep the suffix. The files met so far are
    recorded in the shared folder under `name`.
    """
    now = {}
    for pattern in patterns:
        fs, p = _fs(spark, pattern)
        for found in fs.globStatus(p) or []:
            files = fs.listFiles(found.getPath(), True)
            while files.hasNext():
                f = files.next()
                now[f.getPath().toString()] = f"{f.getLen()}:{f.getModificationTime()}"
    record = work_path(spark, "generations", name)
    fs, p = _fs(spark, record)
    met = spark.read.parquet(record).collect() if fs.exists(p) else []
    number = max((r.number for r in met), default=0)
    before = {r.path: r.stamp for r in met if r.number == number}
    if any(now.get(path) != stamp for path, stamp in before.items()):
        number, before = number + 1, {}
    new = [(number, path, stamp) for path, stamp in now.items() if path not in before]
    if new:
        spark.createDataFrame(new, "number int, path string, stamp string").coalesce(1).write.mode("append").parquet(record)
    return f"-{number}" if number else ""


def memo_table(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """A small derived table computed once per key and kept in the shared folder.

    Each computation writes a new attempt folder; any attempt with a
    _SUCCESS marker is reused, so a crashed attempt is simply ignored.
    """
    root = work_path(spark, "memo", name, key)
    fs, p = _fs(spark, root)
    if fs.exists(p):
        for st in fs.listStatus(p):
            attempt = st.getPath()
            if st.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt, "_SUCCESS")):
                return spark.read.parquet(attempt.toString())
    target = f"{root}/{uuid.uuid4().hex}"
    build().write.parquet(target)
    return spark.read.parquet(target)


ROWS_PER_TASK = 500_000
#: Fewer rows than this are not worth a task of their own.
LEAST_ROWS_PER_TASK = 5_000


def right_sized(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Checkpoint `df` in as many tasks as the session has cores, or more where they would get over `rows_per_task` rows.

    Iterative learners run one job per iteration; on small tables most of
    that time is per-task overhead, so these get fewer tasks.
    """
    d = durable(df)
    n = d.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, n // LEAST_ROWS_PER_TASK), -(-n // rows_per_task))
    now = d.rdd.getNumPartitions()
    if parts == 1:
        return d.coalesce(1) if now > 1 else d
    return durable(d.repartition(parts)) if parts != now else d

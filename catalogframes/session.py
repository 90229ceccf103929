"""Session settings and the shared scratch location for materialized intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are tuned for: adaptive execution (coalescing, skew splits and
# runtime broadcast of small join sides measured after their shuffle), and Arrow batches
# bounded in rows so that large catalog pages stream through the decoder.  Plans have
# thousands of expressions, and noting the calling line of each would double their build time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Paths of the tables that this process made with ``materialize``.
_MADE: set[str] = set()


def build_session(master: str = "local[*]", app: str = "catalogframes", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = (SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    The cluster names it in ``spark.checkpoint.dir`` (a static setting, read from the
    session).  When it is unset (local runs and tests) a folder under the system temporary
    directory is chosen once and registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="catalogframes-")
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the scratch root; callers own what they write there."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back.

    Cuts lineage (a lost executor re-reads files rather than recomputing the plan) and lets
    several consumers share one computation without holding it in executor memory.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    _MADE.add(_hadoop_fs(spark, path)[1].toUri().getPath())
    return spark.read.parquet(path)


def discard(table: DataFrame) -> None:
    """Removes a table that this run made with ``materialize`` and that no later step reads.

    Anything outside the scratch folder is left alone.
    """
    spark = table.sparkSession
    for path in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        _, root = _hadoop_fs(spark, scratch_root(spark))
        fs, folder = _hadoop_fs(spark, path)
        if folder.toUri().getPath() in _MADE and folder.getParent().toUri().getPath() == root.toUri().getPath():
            fs.delete(folder, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    The package is zipped in memory, written to the shared scratch folder through the
    cluster's file system, and added with ``addPyFile``; harmless when the package is
    already installed on the executors.
    """
    if spark.conf.get("catalogframes.shipped", "false") == "true":
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{new_scratch_path(spark, 'pyfiles')}/catalogframes.zip"
    fs, hpath = _hadoop_fs(spark, archive)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("catalogframes.shipped", "true")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fs_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def fs_touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.create(hpath, True).close()


def fs_signature(spark: SparkSession, path: str) -> str:
    """A short fingerprint of the files under ``path`` (names, sizes, modification times)."""
    import hashlib

    fs, hpath = _hadoop_fs(spark, path)
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]

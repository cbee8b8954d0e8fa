"""Session helpers: shared work folders, table versions and the placement of training rows.

Jobs that write tables or models put them under a folder that every executor
can reach. That folder comes from the session's ``spark.checkpoint.dir``; on a
cluster it must be set by the operator. Only a local session without it gets a
fresh folder of its own, which this module then records as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder; any other session
    without it is refused, since a machine-local folder is not shared.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs write their tables and models below it"
        )
    root = tempfile.mkdtemp(prefix="pixclass-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read back.

    Later steps then read it instead of computing it again, and Spark plans joins
    by its real size: a small summary is broadcast, a large one is not.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, lines: list[str], overwrite: bool = False) -> None:
    """Write a small driver-side text (rule listings, model notes) as one UTF-8 file.

    Only for text whose size is bounded by a model, never by the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    out = fs.create(hpath, True)
    try:
        data = ("\n".join(lines) + "\n").encode("utf-8")
        out.write(bytearray(data))
    finally:
        out.close()


def fixed_placement(df: DataFrame, rows_per_partition: int = 250_000, least: int = 8) -> DataFrame:
    """Training rows in an order that follows from the rows alone.

    Learners sum and sample by partition, so a model would otherwise change with
    the files' layout and the cluster's size. Rows go by hash of ``row_id`` into a
    number of partitions set by their count, and are sorted within each.
    """
    partitions = max(least, -(-df.count() // rows_per_partition))
    keys = [c for c in ("row_id", "label", "features") if c in df.columns]
    return df.repartition(partitions, keys[0]).sortWithinPartitions(*keys)


def next_version(spark: SparkSession, table_dir: str) -> str:
    """The path of a new version of a table; versions that a stopped write left incomplete are passed over."""
    numbers = [int(name[1:]) for name, _ in table_versions(spark, table_dir)]
    return f"{table_dir}/v{max(numbers, default=0) + 1:08d}"


def table_versions(spark: SparkSession, table_dir: str) -> list[tuple[str, bool]]:
    """Names of a table's version folders in order, and whether each was written to its end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [st.getPath() for st in fs.listStatus(path)]
    return sorted(
        (f.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))
        for f in folders
        if f.getName()[:1] == "v" and f.getName()[1:].isdigit()
    )

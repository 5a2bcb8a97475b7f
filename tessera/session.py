"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables must put them in shared
storage that every executor can reach.  The cluster names that place in
``spark.checkpoint.dir``; this module reads it from the session and only
falls back to a caller-supplied folder when the setting is absent (as in
local tests).
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a local session needs to behave like the cluster configuration
# these jobs are written for: adaptive execution (partition coalescing and
# skew-join splitting), UTC timestamps, Arrow batches at Python borders.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "tessera", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the recommended settings (tests and small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only when none is configured."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to cut lineage (set it on the cluster, or call ensure_checkpoint_dir)")
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one intermediate table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    spark = df.sparkSession
    shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=eager)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used where an iterative job needs a lineage cut that is also cheap to
    re-read column by column; the written table outlives executor loss.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


# Makes Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Intermediate tables of one job in the shared folder, deleted when the ``with`` block ends.

    A result that outlives the block must not read them: write it with
    :func:`materialize` inside the block and return that.  Every step of such a
    job reads written tables, so the shuffle files of a step go when it ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> ScratchTables:
        self.drop_shuffles = self.spark.conf.get(DROP_SHUFFLES, "false")
        self.spark.conf.set(DROP_SHUFFLES, "true")
        return self

    def write(self, df: DataFrame, name: str, by: list[str] | None = None) -> DataFrame:
        """Write ``df`` and read it back; a folder for each value of the columns ``by`` lets readers skip the others."""
        path = scratch_path(self.spark, name)
        self.paths.append(path)
        # A table in folders is one to be read often, which pays for the tighter packing.
        df.write.mode("error").parquet(path, partitionBy=by, compression="zstd" if by else None)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and delete the tables that were written under this name before; ``df`` may still read them."""
        before = [path for path in self.paths if path.rsplit("/", 1)[-1].startswith(f"{name}-")]
        table = self.write(df, name)
        self.delete(before)
        return table

    def __exit__(self, *error) -> None:
        self.spark.conf.set(DROP_SHUFFLES, self.drop_shuffles)
        self.delete(self.paths)

    def delete(self, paths: list[str]) -> None:
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in paths:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(conf).delete(place, True)


def ship_by_value(module_name: str) -> None:
    """Send a module that defines Python UDFs to the workers by value.

    Python workers then need no copy of this package on their path; the
    functions travel inside the task, as closures do.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Replay-safe and atomically replaced tables on a shared file system.

Two layouts are used by the sinks:

``VersionedTable``  ``<root>/v=<n>/data`` holds a complete snapshot and
    ``<root>/v=<n>/batches`` the ids of the batches merged into it. A new
    version is claimed by a file that only one writer can create, written to a
    staging folder and renamed into place. Object stores copy files on a rename;
    readers skip versions whose ``_SUCCESS`` file has not arrived.

``BatchTable``  ``<root>/data/batch_id=<n>`` holds what micro-batch ``n``
    wrote, replaced as a whole when the batch is replayed (dynamic partition
    overwrite), and the empty file ``<root>/commits/<n>`` marks it finished.
    Readers keep only marked batches, so a batch that failed half-way is
    invisible.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.offset_ranges import RANGE_SCHEMA, merge_ranges, offset_ranges, outside_ranges


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; 0 if it reads none."""
    spark, total = df.sparkSession, 0
    for name in df.inputFiles():
        fs, p = _fs(spark, spark.sparkContext._jvm.java.net.URI(name))
        total += fs.getFileStatus(p).getLen()
    return total


def touch(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


class VersionedTable:
    """A table replaced atomically by writing whole new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/data/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={v}/data")

    def merged_batches(self) -> set[str]:
        v = self.current_version()
        if v is None or not path_exists(self.spark, f"{self.root}/v={v}/batches"):
            return set()
        return {r[0] for r in self.spark.read.parquet(f"{self.root}/v={v}/batches").collect()}

    def write(self, df: DataFrame, batches: set[str] | None = None) -> int:
        """Write ``df`` as the next version; returns its number."""
        current = self.current_version()
        nxt = 0 if current is None else current + 1
        self._claim(nxt)
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{staging}/data")
        ids = sorted(batches or set())
        (self.spark.createDataFrame([(b,) for b in ids], "batch string")
         .coalesce(1).write.mode("errorifexists").parquet(f"{staging}/batches"))
        if not rename(self.spark, staging, f"{self.root}/v={nxt}"):
            raise RuntimeError(f"version {nxt} of {self.root} was written concurrently")
        return nxt


    def _claim(self, version: int) -> None:
        """Create the version's claim file; only one writer can. A claim outlives a failed
        writer, so that nothing is lost unnoticed: delete the file it names to write again."""
        claim = f"{self.root}/claims/{version}"
        if path_exists(self.spark, claim):
            raise RuntimeError(f"version {version} of {self.root} is being written, or its writer failed; see {claim}")
        fs, path = _fs(self.spark, claim)
        fs.create(path, False).close()


class BatchTable:
    """Micro-batch output keyed by batch id; replays overwrite, never add.

    ``file_format`` is any of Spark's file formats that keep the rows' types, written with ``options``.
    """

    def __init__(self, spark: SparkSession, root: str, owner: str | None = None, file_format: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.file_format, self.options = file_format, options or {}
        self.root = root.rstrip("/")
        self.owner = owner
        self._claimed = False

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id`` with ``batch`` and mark it finished.

        Meant for ``foreachBatch``. The data lands under its own partition with
        dynamic overwrite, so a replayed batch replaces what the failed attempt
        wrote. The commit marker is written last. A table bound to an owner (one
        streaming checkpoint) refuses writes from any other owner: a new
        checkpoint would restart batch ids at 0 and overwrite old batches.
        """
        self._store(batch, batch_id)
        touch(batch.sparkSession, f"{self.commits_path}/{batch_id}")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        if self.owner is not None and not self._claimed:
            self._claim(batch.sparkSession)
            self._claimed = True
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.format(self.file_format).options(**self.options)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").save(self.data_path))

    def write_records(self, records: DataFrame, batch_id: int, offset: str = "offset", result: DataFrame | None = None) -> None:
        """Write a batch of new log records and note which offsets the table holds now.

        With ``result``, what was made of the records is written in their place; the records should be cached then.
        The ranges of offsets are stored anew with every batch, so finding copies of earlier records
        (``new_records``) never reads the records themselves.
        """
        self._store(records if result is None else result, batch_id)
        path, held = f"{self.data_path}/batch_id={batch_id}", self.held_ranges(batch_id)
        if result is not None:
            held = merge_ranges(held.unionByName(offset_ranges(records, offset)))
        elif path_exists(self.spark, path):
            written = self.spark.read.format(self.file_format).options(**self.options).schema(f"partition int, `{offset}` bigint").load(path)
            held = merge_ranges(held.unionByName(offset_ranges(written, offset)))
        held.write.mode("overwrite").parquet(f"{self.root}/ranges/{batch_id}")
        touch(self.spark, f"{self.commits_path}/{batch_id}")

    def held_ranges(self, before: int | None = None) -> DataFrame:
        """The offsets stored by all finished batches, or those before one: partition, first, last."""
        done = [i for i in self.finished_batches() if before is None or i < before]
        if not done:
            return self.spark.createDataFrame([], RANGE_SCHEMA)
        return self.spark.read.schema(RANGE_SCHEMA).parquet(f"{self.root}/ranges/{done[-1]}")

    def new_records(self, batch: DataFrame, batch_id: int, offset: str = "offset") -> DataFrame:
        """Rows of ``batch`` that earlier batches don't hold, once each.

        The batch's own earlier attempt doesn't count, so a replay gives the same rows.
        """
        return outside_ranges(batch.distinct(), self.held_ranges(batch_id), offset)

    def finished_batches(self) -> list[int]:
        """Ids of batches whose write completed."""
        return sorted(int(n) for n in list_children(self.spark, self.commits_path) if n.isdigit())

    def _claim(self, spark: SparkSession) -> None:
        """Bind the table to ``owner`` on first use; refuse any other owner.

        The owner is one small file, so the check costs the same on the
        millionth batch as on the first.
        """
        path = f"{self.root}/owner"
        if not path_exists(spark, path):
            spark.createDataFrame([(self.owner,)], "owner string").coalesce(1).write.parquet(path)
        found = spark.read.parquet(path).first()[0]
        if found != self.owner:
            raise RuntimeError(f"{self.root} belongs to another streaming query ({found})")

    def read(self, schema: str | None = None) -> DataFrame:
        """Rows of finished batches only, with their ``batch_id``.

        ``schema`` (a DDL string without ``batch_id``) is needed when no
        batch has written rows yet; otherwise it is taken from the files.
        """
        spark = self.spark
        has_rows = any(n.startswith("batch_id=") for n in list_children(spark, self.data_path))
        done_ids = self.finished_batches()
        if not (has_rows and done_ids):
            if schema is None:
                raise FileNotFoundError(f"no finished batch with rows under {self.root}")
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        done = spark.createDataFrame([(i,) for i in done_ids], "batch_id bigint")
        reader = spark.read.format(self.file_format).options(**self.options)
        if schema is not None:
            reader = reader.schema(f"{schema}, batch_id bigint")
        data = reader.load(self.data_path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
        # Sent to every task: dealt out by batch, all rows of a large batch would meet in one.
        return data.join(F.broadcast(done), "batch_id", "left_semi")

"""Batch-keyed result tables for ``foreachBatch`` sinks.

Each micro-batch writes its rows into a new folder
``<table>/batch_id=<n>/attempt=<id>`` and never deletes anything.
Structured Streaming re-runs an uncommitted batch with the same id and the
same input after a failure or restart, so every complete attempt of a batch
holds the same rows; readers take exactly one complete attempt per batch id
(the one with the smallest id), so a replay is never counted twice.  Readers
then reduce the batches with the same rules as the batch jobs, so the final
table never depends on how the input was split into batches or in what order
it arrived.

Compaction folds every batch up to ``n`` into
``<snapshots>/upto=<n>/attempt=<id>``; readers take the newest complete
snapshot plus the batches after it, so reads stay proportional to the table,
not to the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.sources.tables import table_path

# Rows are spread over this many symbol buckets inside each batch folder, so a
# job that needs a few symbols reads only their buckets.
BUCKETS = 64


def symbol_bucket(symbol: str = "symbol") -> F.Column:
    return F.pmod(F.xxhash64(F.col(symbol)), F.lit(BUCKETS)).cast("int")


def _write_new(df: DataFrame, folder: str, bucket_by: str | None) -> str:
    path = f"{folder}/attempt={uuid.uuid4().hex[:12]}"
    if bucket_by:
        # Rows of a bucket come together first, or every task would write a file for each bucket.
        bucketed = df.withColumn("bucket", symbol_bucket(bucket_by)).hint("rebalance", "bucket")
        bucketed.write.mode("errorifexists").partitionBy("bucket").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def write_batch(df: DataFrame, table: str, batch_id: int, bucket_by: str | None = None) -> str:
    """Writes this batch's rows as a new attempt of ``batch_id``, bucketed by ``bucket_by`` if given; returns its folder."""
    return _write_new(df, f"{table.rstrip('/')}/batch_id={batch_id}", bucket_by)


def _with_columns(schema: T.StructType, **extra: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(n, t) for n, t in extra.items())])


class _Files:
    """Directory listings through the cluster's file system (metadata only)."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, *parts):
        Path = self.jvm.org.apache.hadoop.fs.Path
        p = Path(parts[0])
        for part in parts[1:]:
            p = Path(p, part)
        return p

    def children(self, folder: str, prefix: str) -> list[tuple[str, str]]:
        """(name, full path) of the sub-folders of ``folder`` whose names start with ``prefix``."""
        path = self._path(folder)
        fs = path.getFileSystem(self.conf)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                out.append((name, status.getPath().toString()))
        return out

    def complete(self, folder: str) -> bool:
        path = self._path(folder, "_SUCCESS")
        return path.getFileSystem(self.conf).exists(path)

    def first_complete_attempt(self, folder: str) -> str | None:
        done = sorted(p for n, p in self.children(folder, "attempt=") if self.complete(p))
        return done[0] if done else None


def complete_batches(spark: SparkSession, table: str, after: int | None = None) -> list[str]:
    """One complete attempt folder per batch id (above ``after`` when given)."""
    files = _Files(spark)
    chosen = []
    for name, path in files.children(table, "batch_id="):
        if after is not None and int(name.split("=", 1)[1]) <= after:
            continue
        attempt = files.first_complete_attempt(path)
        if attempt:
            chosen.append(attempt)
    return chosen


def read_batches(
    spark: SparkSession, table: str, schema: T.StructType, bucketed: bool = False, after: int | None = None
) -> DataFrame:
    """The batches written so far, one attempt each, with ``batch_id`` (and ``bucket``)."""
    extra = {"batch_id": T.LongType(), "attempt": T.StringType()}
    if bucketed:
        extra["bucket"] = T.IntegerType()
    full = _with_columns(schema, **extra)
    paths = complete_batches(spark, table, after)
    if not paths:
        # The filter tells the optimizer that there are no rows, so it leaves out the joins with them.
        nothing = spark.range(0).where(F.lit(False))
        return nothing.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in full if f.name != "attempt"))
    return spark.read.schema(full).option("basePath", table).parquet(*paths).drop("attempt")


def latest_snapshot(spark: SparkSession, snapshots: str) -> tuple[int, str] | None:
    """(n, folder) of the newest complete ``<snapshots>/upto=<n>`` snapshot, or None."""
    files = _Files(spark)
    best = None
    for name, path in files.children(snapshots, "upto="):
        n = int(name.split("=", 1)[1])
        attempt = files.first_complete_attempt(path)
        if attempt and (best is None or n > best[0]):
            best = (n, attempt)
    return best


def read_compacted(
    spark: SparkSession, table: str, snapshots: str, schema: T.StructType, bucketed: bool = True
) -> DataFrame:
    """The newest snapshot (as batch -1) plus every batch written after it."""
    snap = latest_snapshot(spark, snapshots)
    later = read_batches(spark, table, schema, bucketed=bucketed, after=snap[0] if snap else None)
    if snap is None:
        return later
    full = _with_columns(schema, bucket=T.IntegerType()) if bucketed else schema
    rows = spark.read.schema(full).option("basePath", snap[1]).parquet(snap[1])
    return rows.withColumn("batch_id", F.lit(-1).cast("long")).select(*later.columns).unionByName(later)


def write_snapshot(df: DataFrame, snapshots: str, upto: int, bucket_by: str | None = "symbol") -> None:
    """Writes the reduced rows of every batch up to ``upto``, unless a complete snapshot exists."""
    folder = f"{snapshots}/upto={upto}"
    if _Files(df.sparkSession).first_complete_attempt(folder) is None:
        _write_new(df, folder, bucket_by)


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the parquet files landing in ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream over the landed table ``name``, be it a folder of part files or one file.

    Spark streams folders only, so a single file is picked out of its folder.
    """
    path = table_path(base, name)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(target).isDirectory():
        return landed_stream(spark, path, schema)
    return landed_stream(spark, base, schema, file_glob=f"{name}.parquet")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything available now, then stops; progress is kept in ``checkpoint``.

    Restarting with the same checkpoint resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class CompactedLog:
    """A batch-keyed log whose batches fold into snapshots with one reduce rule.

    ``reduce`` maps rows of the log to its reduced form with the same schema,
    so a snapshot of reduced rows plus later batches reduces to the same
    result as all batches.  Every batch is written in reduced form.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, reduce, compact_every: int = 50,
                 bucket_by: str | None = "symbol"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.compact_every = compact_every
        self.bucket_by = bucket_by

    @property
    def batches_path(self) -> str:
        return f"{self.folder}/batches"

    @property
    def snapshots_path(self) -> str:
        return f"{self.folder}/snapshots"

    def rows(self) -> DataFrame:
        """The newest snapshot plus every later batch, with ``batch_id`` (and ``bucket``)."""
        return read_compacted(
            self.spark, self.batches_path, self.snapshots_path, self.schema, bucketed=self.bucket_by is not None
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df.select(*self.schema.fieldNames()), self.batches_path, batch_id, self.bucket_by)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Folds every batch up to ``upto`` into one snapshot of reduced rows."""
        folded = self.reduce(self.rows().where(F.col("batch_id") <= upto))
        write_snapshot(folded.select(*self.schema.fieldNames()), self.snapshots_path, upto, self.bucket_by)

    def parts(self) -> int:
        """How many folders ``rows`` reads: the newest snapshot, if any, and every later batch."""
        snapshot = latest_snapshot(self.spark, self.snapshots_path)
        later = complete_batches(self.spark, self.batches_path, after=snapshot[0] if snapshot else None)
        return len(later) + (snapshot is not None)

    def table(self) -> DataFrame:
        """The reduced rows of all batches; a single batch or snapshot is read as it was written."""
        return (self.rows() if self.parts() == 1 else self.reduce(self.rows())).select(*self.schema.fieldNames())

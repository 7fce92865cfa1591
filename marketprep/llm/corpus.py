"""Reading corpus tables and handing their texts to Python in bounded batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.session import run_dir

#: Characters of text that one batch of results may stem from.
BATCH_CHARS = 4_000_000
#: Bits in which ``sieved`` marks the wanted keys: 4 MB, however many there are.
SIEVE_BITS = 2**25
#: Folders written so far within ``stored_result``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files that no DataFrame needs any more.

    Spark keeps them until the driver happens to collect its garbage, which on
    a large heap can take longer than the whole job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _new_folder(spark: SparkSession, name: str) -> str:
    path = run_dir(spark, name)
    if (written := _written.get()) is not None:
        written.append(path)
    return path


def _table_name(path: str) -> str:
    return path.rsplit("/", 1)[-1].replace("-", "_")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then read files that survive a lost executor instead of
    computing ``df`` again.
    """
    path = _new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    release_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(parts: list[DataFrame], key: str, name: str) -> DataFrame:
    """The rows of ``parts`` written to the shared folder in buckets of ``key``,
    so that joins on it need not shuffle them again.  The parts are computed one
    after another, so that only one is being shuffled at a time.  The session's
    catalogue keeps the table's name."""
    spark = parts[0].sparkSession
    path = _new_folder(spark, name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = _table_name(path)
    for part in parts:
        writer = part.repartition(buckets, key).write.mode("append").bucketBy(buckets, key).sortBy(key)
        writer.option("path", path).option("compression", "zstd").saveAsTable(table)
        release_shuffles(spark)
    return spark.table(table)


def stored_result(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``compute`` returns, stored, without the tables that it stored on the
    way: those are removed, so that they do not fill the disks during later steps."""
    made: list[str] = []
    outer = _written.set(made)
    try:
        rows = compute()
    finally:
        _written.reset(outer)
    result = stored(rows, name)
    spark = result.sparkSession
    for folder in made:
        spark.sql(f"DROP TABLE IF EXISTS {_table_name(folder)}")
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def sieved(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others.

    A join that follows then shuffles little more than the rows it keeps.  The
    wanted keys are sent to the executors as bits of their hashes, so their size
    is bounded; the more keys there are, the more other rows pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS)) + 1
    number, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marks = wanted.groupBy(number.alias("__number")).agg(F.bitmap_construct_agg(place).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), number == F.col("__number")).where(marked).select(rows.columns)


def text_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the incoming batches with their texts (null becomes empty),
    so that no slice but a single long document exceeds BATCH_CHARS."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > BATCH_CHARS:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]

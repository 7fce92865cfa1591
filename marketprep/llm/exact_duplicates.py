"""Exact duplicates, merged in stages that no large group of copies can stall.

Copies are merged within each task first, then within salted parts of their
digest group, and only the parts' winners meet.  Every stage groups by the
whole content, not by its digest alone.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, stored, stored_result, text_batches

SALTS = 32
WHITE_SPACE = b" \t\n\v\f\r"


def _local_merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its digest; the first copy in a batch also carries the
    content, its number of copies there and the best of them."""
    for batch, texts in text_batches(batches, "text"):
        ids, rows = batch.column("id"), batch.column("row").to_pylist()
        order = batch.column("id").to_pylist()
        digests, contents, first = [], [], {}
        copies, best = [0] * len(texts), list(range(len(texts)))
        rank = [(-len(t), i is None, i if i is not None else 0, r) for t, i, r in zip(texts, order, rows, strict=True)]
        for k, text in enumerate(texts):
            content = text.encode().translate(None, WHITE_SPACE)
            digests.append(hashlib.sha256(content).digest())
            at = first.setdefault(content, k)
            contents.append(content if at == k else None)
            copies[at] += 1
            if rank[k] < rank[best[at]]:
                best[at] = k
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                batch.column("row"),
                pa.array(digests, pa.binary()),
                pa.array([c if c is None else zlib.compress(c, 1) for c in contents], pa.binary()),
                pa.array(copies, pa.int64()),
                pa.array([len(texts[b]) for b in best], pa.int64()),
                ids.take(pa.array(best)),
                pa.array([rows[b] for b in best], pa.int64()),
            ],
            ["id", "row", "digest", "content", "copies", "best_chars", "best_id", "best_row"],
        )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """One row per document with the row of its group that stays.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty.  The row with the most code points stays, then the one
    with the smallest id (null last), then the first.  Columns: the id, ``row``
    (``row_col``, or else ``monotonically_increasing_id`` of the input),
    ``keep_id``, ``keep_row``, ``group_size`` and ``digest``.  Other columns are
    not read.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), row.alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, row bigint, digest binary, content binary, copies bigint, best_chars bigint, best_id {kind}, best_row bigint"
    merged = stored(rows.mapInArrow(_local_merge, schema), "exact-duplicates")
    best = F.struct((-F.col("best_chars")).alias("shorter"), F.col("best_id").isNull().alias("unnamed"), "best_id", "best_row")
    parts = (
        merged.where(F.col("content").isNotNull())
        .withColumn("salt", F.pmod("row", F.lit(SALTS)))
        .groupBy("digest", "salt", "content")
        .agg(F.min(best).alias("best"), F.sum("copies").alias("copies"))
    )
    groups = parts.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    winners = groups.select("digest", F.col("best.best_id").alias("keep_id"), F.col("best.best_row").alias("keep_row"), "group_size")
    return merged.select(F.col("id").alias(id_col), "row", "digest").join(winners, "digest")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Row numbers are stored with the rows: computed again, they would change
    with the number of cores present.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")

    def dropped_rows() -> DataFrame:
        groups = duplicate_groups(numbered, id_col, text_col, "__row")
        return groups.where("row <> keep_row").select(F.col("row").alias("__row"))

    dropped = stored_result(dropped_rows, "later-copies")
    return numbered.join(dropped, "__row", "left_anti").drop("__row")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document of its duplicate group that stays."""
    return duplicate_groups(corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

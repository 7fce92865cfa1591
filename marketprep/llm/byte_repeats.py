"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, text_batches
from marketprep.llm.repeats import Symbols, Windows, covered, mixed, with_repeats

STRING_BYTES = 400


def read_bytes(text: str) -> Symbols:
    """A text as UTF-8 bytes, ordered by the eight bytes from each on."""
    content = text.encode()
    places = np.arange(len(content))
    eights = np.ndarray((len(content),), np.dtype("<u8"), content + bytes(8), strides=(1,))
    return Symbols(content, places, places + 1, mixed(eights.astype(np.uint64)))


# The longer the passage, the fewer strings that only share it are compared one
# by one, and the more runs there are; at three quarters both take little room.
BYTE_WINDOWS = Windows(length=STRING_BYTES, anchor=STRING_BYTES * 3 // 4, read=read_bytes)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches, "text"):
        removed, spans, kept = [], [], []
        for text, runs in zip(texts, batch.column("runs").to_pylist(), strict=True):
            content = np.frombuffer(text.encode(), np.uint8)
            gone = covered(len(content), runs, STRING_BYTES)
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(content[~gone].tobytes())
        sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
        columns = [batch.column("id"), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the bytes that remain.

    A byte goes when a string of STRING_BYTES bytes around it also starts
    anywhere else in the corpus, in the same document too; strings do not
    cross documents.  Null counts as empty; a row that repeats another one
    loses all strings of that length; other columns are not read.
    """
    found = with_repeats(docs, BYTE_WINDOWS, keep_first=False, id_col=id_col, text_col=text_col)
    kind = found.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return found.mapInArrow(_remove, schema).withColumnRenamed("id", id_col)


def document_byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    found = without_repeated_strings(corpus_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

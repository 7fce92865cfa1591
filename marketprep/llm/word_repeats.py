"""Removal of passages that repeat earlier ones, word for word.

Passages grow level by level: short ones that repeat are the only candidates
for longer ones, so most of the corpus drops out at the first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, text_batches
from marketprep.llm.repeats import MIX, Symbols, Windows, covered, mixed, with_repeats

PASSAGE_WORDS = 20
#: Masks for the first bytes of a word, by its length.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def read_words(text: str) -> Symbols:
    """A text as words between ASCII white space, ordered by the first letters
    of each and of the next."""
    content = b" ".join(text.encode().split())
    if not content:
        none = np.zeros(0, np.int64)
        return Symbols(b"", none, none, none.astype(np.uint64))
    spaces = np.flatnonzero(np.frombuffer(content, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(content)]])
    eights = np.ndarray((len(content),), np.dtype("<u8"), content + bytes(8), strides=(1,))
    lengths = ends - starts
    words = mixed((eights[starts] & FIRST_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * MIX)
    following = np.concatenate([words[1:], words[:1]])
    return Symbols(content, starts, ends, mixed(words * MIX + following))


WORD_WINDOWS = Windows(length=PASSAGE_WORDS, anchor=5, read=read_words)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches, "text"):
        sizes, removed, kept = [], [], []
        for text, runs in zip(texts, batch.column("runs").to_pylist(), strict=True):
            words = text.encode().split()
            gone = covered(len(words), runs, PASSAGE_WORDS)
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if removed[-1] else words))
        columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``,
    the words that remain, joined by single spaces.

    A word goes when PASSAGE_WORDS words around it also start earlier: in a
    document with a smaller id (null is smallest), or further up in the same
    one.  Null counts as empty; rows that repeat an id and its text are one
    document and fare alike; other columns are not read.
    """
    found = with_repeats(docs, WORD_WINDOWS, keep_first=True, id_col=id_col, text_col=text_col)
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(_remove, f"id {kind}, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)


def document_word_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    found = without_repeated_passages(corpus_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

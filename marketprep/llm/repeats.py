"""Passages of a fixed length that occur more than once in a corpus.

Comparing every window of a corpus would move many times its size.  Instead,
each window is represented by its anchor, the position whose content has the
least hash value among those in the window.  Equal windows have equal anchors
at equal distances, and neighbouring windows mostly share theirs, so the
windows form short runs that are compared in two levels:

1. A run can only repeat where the short passage at its anchor repeats.
2. Runs with equal passages are compared whole.  Only where runs with one
   passage differ are their windows compared one by one, for one run of each
   content.

Every step groups or joins by content hashes of at least 64 bits at the first
level and 128 bits where the result is decided, and combines before shuffles,
so a passage that a third of all documents share is no heavier than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketprep.llm.corpus import stored, text_batches

MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


@dataclass
class Symbols:
    """A text as a sequence of symbols: its content, where each symbol starts
    and ends in it, and a value of each symbol's content to choose anchors by."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    order: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` symbols, sieved by passages of ``anchor`` symbols."""

    length: int
    anchor: int
    read: Callable[[str], Symbols]


def mixed(values: np.ndarray) -> np.ndarray:
    """Values spread evenly over 64 bits."""
    values = (values ^ (values >> HALF)) * MIX
    values = (values ^ (values >> HALF)) * MIX
    return values ^ (values >> HALF)


def anchors(order: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive values the place of the least (leftmost on ties)."""
    count = len(order) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(len(order).bit_length())
    places = np.arange(len(order), dtype=np.uint64)
    packed = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    packed[: len(order)] = (order >> bits << bits) | places
    blocks = packed.reshape(-1, width)
    until = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(since[:count], until[width - 1 : width - 1 + count])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _runs(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of windows with one anchor: passage and content hash, start, count."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch, texts in text_batches(batches, "text"):
            places, passages, spans, starts, counts = [], [], [], [], []
            for place, text in enumerate(texts):
                symbols = windows.read(text)
                usable = symbols.order[: max(0, len(symbols.starts) - windows.anchor + 1)]
                chosen = anchors(usable, windows.length - windows.anchor + 1)
                if not len(chosen):
                    continue
                first = np.flatnonzero(np.diff(chosen, prepend=-1))
                count = np.diff(first, append=len(chosen))
                at, content = chosen[first], symbols.content
                passage_ends = symbols.ends[at + windows.anchor - 1].tolist()
                span_ends = symbols.ends[first + count + windows.length - 2].tolist()
                passages += [digest(content[a:b]) for a, b in zip(symbols.starts[at].tolist(), passage_ends, strict=True)]
                spans += [digest(content[a:b]) for a, b in zip(symbols.starts[first].tolist(), span_ends, strict=True)]
                places.append(np.full(len(first), place))
                starts.append(first)
                counts.append(count)
            if places:
                rows = pa.array(np.concatenate(places))
                columns = [batch.column("id").take(rows), batch.column("tag").take(rows), pa.array(signed(passages)), pa.array(signed(spans))]
                columns += [pa.array(np.concatenate(c).astype(np.int32)) for c in (starts, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "tag", "passage", "span", "start", "n"])

    return find


def _single_windows(windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The content hash of every window of the runs that come with a text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            places, starts, hashes = [], [], []
            for place, (text, runs) in enumerate(zip(texts, batch.column("runs").to_pylist(), strict=True)):
                symbols = windows.read(text)
                own = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in runs])
                ends = symbols.ends[own + windows.length - 1].tolist()
                hashes += [xxhash.xxh3_128_digest(symbols.content[a:b]) for a, b in zip(symbols.starts[own].tolist(), ends, strict=True)]
                places.append(np.full(len(own), place))
                starts.append(own.astype(np.int32))
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            rows = pa.array(np.concatenate(places))
            columns = [batch.column("id").take(rows), batch.column("tag").take(rows), pa.array(np.concatenate(starts))]
            columns += [pa.array(np.ascontiguousarray(halves[:, i])) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "tag", "start", "high", "low"])

    return find


def same_document(left: str, right: str) -> Column:
    return F.col(f"{left}.id").eqNullSafe(F.col(f"{right}.id")) & (F.col(f"{left}.tag") == F.col(f"{right}.tag"))


def with_repeats(docs: DataFrame, windows: Windows, keep_first: bool, id_col: str, text_col: str) -> DataFrame:
    """(id, text, runs) for every document, where ``runs`` holds (start, n):
    the starts of windows that occur elsewhere too, or, with ``keep_first``,
    that occurred earlier (smaller id, then smaller start).

    ``runs`` is null where nothing repeats.  A document is its id and text:
    rows that repeat both are occurrences of their own without
    ``keep_first``, and one document with it.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("tag"), text.alias("text"))
    document = f"id {texts.schema['id'].dataType.simpleString()}, tag int"

    runs = texts.mapInArrow(_runs(windows), f"{document}, passage bigint, span bigint, start int, n int")
    repeated = runs.groupBy("passage").agg(F.count("*").alias("k")).where("k > 1").select("passage")
    runs = stored(runs.join(repeated, "passage", "left_semi"), "repeated-passages")

    place = F.struct("id", "tag", "start")
    contents = runs.groupBy("passage", "span").agg(F.count("*").alias("k"), F.min(place).alias("first"), F.max("n").alias("n"))
    contents = stored(contents, "passage-contents")
    several = contents.groupBy("passage").agg(F.count("*").alias("contents")).where("contents > 1").select("passage")
    apart = contents.join(several, "passage", "left_semi").select("first.id", "first.tag", F.struct("first.start", "n").alias("run"))
    apart = apart.groupBy("id", "tag").agg(F.collect_list("run").alias("runs"))
    singles = texts.alias("t").join(apart.alias("a"), same_document("t", "a")).select("t.*", "a.runs")
    singles = stored(singles.mapInArrow(_single_windows(windows), f"{document}, start int, high bigint, low bigint"), "single-windows")
    firsts = singles.groupBy("high", "low").agg(F.count("*").alias("k"), F.min(place).alias("first")).where("k > 1").drop("k")
    firsts = stored(firsts, "repeated-windows")
    found = singles.join(firsts, ["high", "low"])
    again = runs.join(contents.where("k > 1").select("passage", "span", "first"), ["passage", "span"])
    if keep_first:
        found, again = (df.where(place != F.col("first")) for df in (found, again))
    marks = found.select("id", "tag", "start", F.lit(1).alias("n")).unionAll(again.select("id", "tag", "start", "n"))
    # Stored before the texts are shuffled, so that both never fill the disks at once.
    marks = stored(marks.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeats")
    return texts.alias("t").join(marks.alias("m"), same_document("t", "m"), "left").select("t.id", "t.text", "m.runs")


def covered(size: int, runs: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts in one of the runs."""
    if not runs:
        return np.zeros(size, bool)
    change = np.zeros(size + 1, np.int32)
    starts = np.array([r["start"] for r in runs])
    np.add.at(change, starts, 1)
    np.add.at(change, starts + np.array([r["n"] for r in runs]) + length - 1, -1)
    return np.cumsum(change[:-1]) > 0

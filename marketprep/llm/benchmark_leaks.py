"""Documents that hold benchmark items, word for word or nearly so.

A window of a document is compared with the items through SimHash
fingerprints: a fingerprint of 64 bits is cut into eight blocks, and two
fingerprints within the search radius must agree in one block up to its share
of the radius, so looking every block up finds all of them.  The candidates
are then verified by the exact similarity of their word shingles, weighted by
how often each occurs.

Windows are as long as the items and are taken wherever a document shares a
shingle with one; elsewhere no similarity is possible.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, stored, text_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Differing bits up to which fingerprints are candidates.  At a similarity of
#: 0.8 about 10 bits differ, with a deviation of 3.
RADIUS = 23
BLOCKS = 8
#: Characters of benchmark text that are matched in one pass over the documents.
PASS_CHARS = 50_000_000
WORDS = re.compile(r"\w+")
STEP = np.uint64(0x9E3779B97F4A7C15)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


def shingle_keys(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for every ``size`` consecutive word numbers."""
    n = max(0, len(words) - size + 1)
    words = words.astype(np.uint64) + np.uint64(1)
    keys = reduce(lambda key, i: (key ^ (key >> np.uint64(29))) * STEP + words[i : i + n], range(size), np.zeros(n, np.uint64))
    keys = (keys ^ (keys >> np.uint64(32))) * STEP
    return keys ^ (keys >> np.uint64(29))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """SimHash of shingles, as eight bytes; repeated shingles weigh more."""
    bits = np.unpackbits(keys.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * bits > len(keys))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    return sum((a & b).values()) / max(1, sum((a | b).values()))


class BenchmarkIndex:
    """Benchmark items by shingle and by fingerprint block."""

    def __init__(self, items: list[tuple[object, str]]):
        self.vocabulary: dict[str, int] = {}
        number = self.vocabulary.setdefault
        self.items, self.bags, prints = [], [], []
        postings: dict[int, dict[int, set[tuple[int, int]]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = np.array([number(w, len(self.vocabulary)) for w in WORDS.findall((text or "").lower())], np.int64)
            if not len(words):
                continue
            size = min(SHINGLE_WORDS, len(words))
            keys = shingle_keys(words, size)
            for place, key in enumerate(keys.tolist()):
                postings[size][key].add((place, len(words)))
            self.items.append((item_id, len(words)))
            self.bags.append(Counter(keys.tolist()))
            prints.append(fingerprint(keys))
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        self.postings = {size: dict(found) for size, found in postings.items()}
        self.keys = {size: np.array(sorted(found), np.uint64) for size, found in postings.items()}
        near = BYTE_BITS[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // BLOCKS
        #: For each block and value, the items within the block's share of the radius.
        self.blocks = [[np.flatnonzero(near[value][self.prints[:, block]]) for value in range(256)] for block in range(BLOCKS)]

    def within_radius(self, window: np.ndarray) -> np.ndarray:
        """All items whose fingerprint is within the radius of a window's."""
        found = np.unique(np.concatenate([self.blocks[block][value] for block, value in enumerate(window)]))
        return found[BYTE_BITS[self.prints[found] ^ window].sum(axis=1) <= RADIUS]

    def leaks(self, text: str) -> dict[int, tuple[float, int]]:
        """The items that a text holds, with the similarity and the first word
        of the most similar window."""
        known = self.vocabulary.get
        words = np.array([known(w, -1) for w in WORDS.findall(text.lower())], np.int64)
        best: dict[int, tuple[float, int]] = {}
        for size, item_keys in self.keys.items():
            keys = shingle_keys(words, size)
            at = np.minimum(np.searchsorted(item_keys, keys), len(item_keys) - 1)
            windows = {
                (max(0, min(place - offset, len(words) - length)), length)
                for place in np.flatnonzero(item_keys[at] == keys).tolist()
                for offset, length in self.postings[size][int(keys[place])]
            }
            for start, length in sorted(windows):
                held = keys[start : start + length - size + 1]
                candidates = self.within_radius(fingerprint(held))
                bag = Counter(held.tolist()) if len(candidates) else None
                for item in candidates.tolist():
                    alike = similarity(bag, self.bags[item])
                    if alike >= SIMILARITY and (item not in best or alike > best[item][0]):
                        best[item] = alike, start
        return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", row_col: str | None = None) -> DataFrame:
    """One row per document and benchmark item that it holds: both ids, the
    document's ``row`` (``row_col``, or else ``monotonically_increasing_id`` of
    the input), ``similarity``, and the window as ``first_word`` and ``n_words``.

    Words are runs of letters and digits in lower case.  Items of fewer than
    five words match as a whole.  Null and empty texts hold nothing and are
    held by nothing; repeated rows stay repeated; other columns are not read.
    Items are matched in passes of PASS_CHARS characters, so that the index
    stays small however large the benchmark is.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), row.alias("row"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // PASS_CHARS
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, row bigint, item {items.schema['item'].dataType.simpleString()}, similarity double, first_word bigint, n_words bigint"

    def matcher(index):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_kind = pa.array([item for item, _ in index.value.items]).type if index.value.items else pa.int64()
            for batch, texts in text_batches(batches, "text"):
                found = [(k, *index.value.items[item], *hit) for k, text in enumerate(texts) for item, hit in index.value.leaks(text).items()]
                places, item_ids, lengths, alike, first = zip(*found, strict=True) if found else ((),) * 5
                places = pa.array(places, pa.int64())
                columns = [batch.column("id").take(places), batch.column("row").take(places), pa.array(item_ids, item_kind)]
                columns += [pa.array(alike, pa.float64()), pa.array(first, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "item", "similarity", "first_word", "n_words"])

        return match

    found = []
    for number in range(passes):
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in items.where(part == number).collect()]))
        found.append(stored(rows.mapInArrow(matcher(index), schema), "benchmark-leaks"))
        index.destroy()
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Row numbers are stored with the rows: computed again, they would change
    with the number of cores present.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    held = find_leaks(numbered, benchmark, id_col, text_col, row_col="__row").select(F.col("row").alias("__row")).distinct()
    return numbered.join(held, "__row", "left_anti").drop("__row")


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark")).drop("row")

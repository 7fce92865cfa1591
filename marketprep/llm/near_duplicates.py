"""Near duplicates: documents whose word shingles overlap almost entirely.

The join works on inverted lists.  A list per shingle would grow with the
corpus, as common phrases do, so a list holds the documents that have a whole
group of shingles in common: each document deals its shingles into groups by
their hash.  Two documents that link differ in few shingles, and so must occur
together on a known number of lists.  With that many occurrences required, the
longest lists, those of the smallest groups, are never read; the shingles on
them are looked up in the candidate by binary search.

Groups of near copies are joined in rounds.  In each round every list links
its members to one of them only, so a list of m documents gives m candidates
instead of m * m; documents that are found connected need no further
comparison.  A last round compares what is still apart, pair by pair, so no
link is lost.  Near copies share most of their lists, so lists with the same
documents count as one, and the last round makes a pair on one list, not on
all that it shares.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, sieved, stored, stored_by, stored_result, text_batches
from marketprep.llm.repeats import MIX, same_document

#: Lists of a document that are never read, as a share of those that are.
SKIPPED_LISTS = 0.25
#: The lists are matched, and texts looked up, in so many parts, one after
#: another, so that only one part is being shuffled at a time.
PARTS = 4
STAR_ROUNDS = 2
#: So many lists of each document are known wherever two documents meet.
FIRST_LISTS = 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Pairs are judged by sketches of 1024 bits before they are made.
SKETCH_BITS = 10
SKETCH = [f"s{i}" for i in range(2**SKETCH_BITS // 64)]


@dataclass(frozen=True)
class Overlap:
    """Shingles of ``words`` words link two documents when the intersection is
    at least ``percent`` of the union."""

    words: int
    percent: int

    def apart(self, sizes: int) -> int:
        """The most shingles in which two linked sets differ that have ``sizes`` in all."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    @cache
    def size_ranges(self) -> tuple[list[int], list[int]]:
        """Least and largest sizes of overlapping ranges: any two sets whose
        sizes let them link are in one range together."""
        least, most = [1], [1]
        while most[-1] < 2**40:
            least.append(-(-self.percent * (most[-1] + 1) // 100))
            most.append(least[-1] * 10_000 // self.percent**2)
        return least, most


COPIES = Overlap(words=4, percent=85)


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct shingles of a text as sorted 64-bit hashes.

    Words stand between ASCII white space, with A-Z in lower case; a text with
    fewer words than a shingle is one as a whole.
    """
    parts = text.encode().translate(LOWER).split()
    if not parts:
        return np.zeros(0, np.uint64)
    size = min(words, len(parts))
    content = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(parts) - size + 1]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(content[a:b]) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)], np.uint64))


def short_lists(keys: np.ndarray, overlap: Overlap) -> np.ndarray:
    """The inverted lists that a set of shingles is put on.

    For each range of sizes that it is in, its shingles are dealt into more
    groups than linked sets can differ in shingles.  With ``apart`` differences
    and ``skipped`` groups more than needed, linked sets have skipped + 1
    groups in common, so the largest of those is left when each set leaves out
    its smallest ``skipped`` groups.
    """
    least, most = overlap.size_ranges()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys)])
    found = [np.zeros(0, np.uint64)]
    for number in range(bisect_left(most, len(keys)), bisect_right(least, len(keys))):
        apart = overlap.apart(2 * most[number])
        skipped = int(SKIPPED_LISTS * (apart + 1))
        groups = apart + 1 + skipped
        borders = np.arange(1, groups, dtype=np.uint64) * np.uint64((2**64 - 1) // groups)
        borders = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
        names = np.diff(sums[borders]) + np.arange(groups, dtype=np.uint64) * MIX
        names = (names ^ np.uint64(number)) * MIX
        found.append(names[np.lexsort((names, np.diff(borders)))[skipped:]])
    return np.concatenate(found)


def sketch(keys: np.ndarray, bits: int = 8) -> np.ndarray:
    """The parity of the number of shingles in each of 2**bits cells.  Two sketches
    differ in no more bits than their sets have unshared shingles."""
    cells = np.bincount((keys >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def wide_sketch(keys: np.ndarray) -> bytes:
    """As ``sketch``, with 4096 cells, for sets that differ in many shingles."""
    return sketch(keys, 12).tobytes()


def _describe(overlap: Overlap):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            sets, sizes, sketches, lists = [], [], [], []
            for text in texts:
                keys = shingles(text, overlap.words)
                sets.append(xxhash.xxh3_64_intdigest(keys.tobytes()))
                sizes.append(len(keys))
                sketches.append(sketch(keys, SKETCH_BITS))
                lists.append(short_lists(keys, overlap).view(np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, lists)], dtype=np.int32))
            bits = np.array(sketches).reshape(-1, len(SKETCH))
            columns = [batch.column("id"), batch.column("tag"), pa.array(np.array(sets, np.uint64).view(np.int64)), pa.array(sizes, pa.int64())]
            columns += [pa.array(np.ascontiguousarray(bits[:, i])) for i in range(len(SKETCH))]
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists))))
            yield pa.RecordBatch.from_arrays(columns, ["id", "tag", "set", "n", *SKETCH, "lists"])

    return describe


def _sets(overlap: Overlap):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            keys = [shingles(text, overlap.words) for text in texts]
            columns = [pa.array([len(k) for k in keys], pa.int64()), pa.array(map(wide_sketch, keys), pa.binary())]
            columns.append(pa.array([k.tobytes() for k in keys], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("set"), *columns], ["set", "n", "wide", "keys"])

    return read


def _close(overlap: Overlap):
    """Of candidate pairs, those whose wide sketches allow the needed overlap."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, 64) for c in ("a_wide", "b_wide"))
            apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            sizes = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            near = (100 + overlap.percent) * apart <= (100 - overlap.percent) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return compare


def _verify(overlap: Overlap):
    """Of candidate pairs, those with the needed overlap."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("a_keys"), batch.column("b_keys"), strict=True):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
                shared = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                linked.append(100 * shared >= overlap.percent * (len(few) + len(many) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def shared_lists(described: DataFrame) -> DataFrame:
    """(set, list) of the lists that hold more than one set, with one list for
    all that hold the same sets."""
    found = None
    for part in range(PARTS):
        lists = described.select("set", F.explode("lists").alias("list")).where(F.pmod("list", F.lit(PARTS)) == part)
        shared = lists.groupBy("list").agg(F.count("*").alias("k")).where("k > 1").select("list")
        kept = stored(lists.join(shared, "list", "left_semi").select("set", "list").distinct(), "shared-lists")
        found = found.unionAll(kept) if found else kept
    members = [F.count("*").alias("k"), F.bit_xor("set").alias("sets"), F.bit_xor(F.xxhash64("set")).alias("hashes")]
    chosen = found.groupBy("list").agg(*members).where("k > 1").groupBy("k", "sets", "hashes").agg(F.min("list").alias("list"))
    return stored(found.join(chosen.select("list"), "list", "left_semi"), "distinct-lists")


def components(links: DataFrame) -> DataFrame:
    """(node, label) for the nodes of links (a, b): the least node connected."""
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        known = labels.select(F.col("node").alias("b"), "label")
        near = both.join(known, "b").select(F.col("a").alias("node"), "label")
        onward = labels.join(known.select(F.col("b").alias("label"), F.col("label").alias("next")), "label").select("node", F.col("next").alias("label"))
        least = near.unionAll(onward).groupBy("node").agg(F.min("label").alias("least"))
        moved = stored(labels.join(least, "node").select("node", F.least("label", "least").alias("label"), (F.col("least") < F.col("label")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def sided(sets: DataFrame, side: str) -> DataFrame:
    """One side of a pair: ``set`` named ``side``, the rest with its prefix."""
    return sets.select(*[F.col(c).alias(side if c == "set" else f"{side}_{c}") for c in sets.columns])


def with_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with columns of both sets.  Many pairs may share their
    second set, so that is joined apart, in a join that Spark can split."""
    sets = sets.select("set", *columns)
    seconds = sets.join(pairs.select(F.col("b").alias("set")).distinct(), "set", "left_semi")
    return pairs.join(sided(sets, "a"), "a").join(sided(seconds, "b"), "b")


def may_link(about: DataFrame, overlap: Overlap) -> Column:
    """Whether sizes and sketches, all other columns of ``about``, allow two sets
    to have the needed overlap: they differ in at most (100 - p) / (100 + p) of
    their shingles."""
    sketches = [c for c in about.columns if c not in ("set", "document", "n")]
    apart = sum((F.bit_count(F.col(f"a_{s}").bitwiseXOR(F.col(f"b_{s}"))) for s in sketches), F.lit(0))
    apart = F.greatest(apart, F.abs(F.col("a_n") - F.col("b_n")))
    return (100 + overlap.percent) * apart <= (100 - overlap.percent) * (F.col("a_n") + F.col("b_n"))


def star_pairs(lists: DataFrame, labels: DataFrame, about: DataFrame, overlap: Overlap, number: int) -> DataFrame:
    """Pairs (a, b) that may link, of one member of each list and the others
    whose label differs.  ``number`` varies which member it is."""
    members = lists.join(labels, "set")
    centre = F.min(F.struct(F.xxhash64("set", F.lit(number)).alias("order"), "set", "label")).alias("c")
    pairs = members.join(members.groupBy("list").agg(centre), "list").where("label <> c.label")
    pairs = pairs.select(F.col("set").alias("a"), F.col("c.set").alias("b")).distinct()
    return pairs.join(sided(about, "a"), "a").join(sided(about, "b"), "b").where(may_link(about, overlap)).select("a", "b")


def all_pairs(lists: DataFrame, labels: DataFrame, about: DataFrame, overlap: Overlap) -> DataFrame:
    """All pairs (a, b) that may link, share a list and differ in label.

    A pair is made on the least list that is among the first of both sets; only
    without such a list is it made on every list that it shares.
    """
    members = lists.join(labels, "set")
    apart = members.groupBy("list").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("list")
    members = stored(members.join(apart, "list", "left_semi"), "lists-apart")
    first = members.groupBy("set").agg(F.slice(F.array_sort(F.collect_list("list")), 1, FIRST_LISTS).alias("first"))
    members = members.join(about.drop("document").join(first, "set"), "set")
    left, right = sided(members, "a"), sided(members, "b")
    chosen = F.coalesce(F.array_min(F.array_intersect("a_first", "b_first")), "a_list") == F.col("a_list")
    met = (F.col("a_list") == F.col("b_list")) & (F.col("a_label") < F.col("b_label"))
    return left.join(right, met & may_link(about, overlap) & chosen).select("a", "b")


def relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(set, label) with the labels of linked sets made equal."""
    ends = links.join(sided(labels, "a"), "a").join(sided(labels, "b"), "b")
    merged = components(ends.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct())
    labels = labels.join(merged.withColumnRenamed("label", "merged"), F.col("label") == F.col("node"), "left")
    return labels.select("set", F.coalesce("merged", "label").alias("label"))


def near_duplicate_groups(docs: DataFrame, overlap: Overlap = COPIES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, and ``component_id``, the
    smallest id that links lead to, its own included.

    Null and empty texts have no shingles and link with nothing; repeated rows
    are copies of each other; other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("tag"), text.alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, tag int, set bigint, n bigint, {', '.join(s + ' bigint' for s in SKETCH)}, lists array<bigint>"
    described = stored(texts.mapInArrow(_describe(overlap), schema), "shingle-lists")

    lists = shared_lists(described)
    about = described.select("set", "id", "tag", "n", *SKETCH).join(lists.select("set").distinct(), "set", "left_semi")
    about = stored(about.groupBy("set").agg(F.min(F.struct("id", "tag")).alias("document"), *[F.max(c).alias(c) for c in ("n", *SKETCH)]), "listed-sets")
    chosen = about.select("document.id", "document.tag", "set").alias("c")
    listed = sieved(texts, about.select("document.tag"), "tag")
    parts = [listed.where(F.pmod("tag", F.lit(PARTS)) == part).alias("t") for part in range(PARTS)]
    held = [part.join(chosen, same_document("t", "c")).select("c.set", "t.text") for part in parts]
    keys = stored_by([part.mapInArrow(_sets(overlap), "set bigint, n bigint, wide binary, keys binary") for part in held], "set", "shingle_sets")

    labels = about.select("set", F.col("set").alias("label"))
    for number in range(STAR_ROUNDS + 1):
        if number < STAR_ROUNDS:
            pairs = star_pairs(lists, labels, about, overlap, number)
        else:
            pairs = all_pairs(lists, labels, about, overlap).distinct()
        near = with_sets(stored(pairs, "pairs"), keys, "n", "wide").select("a", "b", "a_n", "b_n", "a_wide", "b_wide")
        pairs = with_sets(stored(near.mapInArrow(_close(overlap), "a bigint, b bigint"), "close-pairs"), keys, "keys")
        links = stored(pairs.select("a", "b", "a_keys", "b_keys").mapInArrow(_verify(overlap), "a bigint, b bigint"), "verified-pairs")
        labels = stored(relabelled(labels, links), "set-labels")

    grouped = described.select("id", "n", "set").join(labels, "set", "left").withColumn("label", F.coalesce("label", "set"))
    least = grouped.where("n > 0").groupBy("label").agg(F.min("id").alias("component_id"))
    found = grouped.join(least, "label", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def without_near_duplicates(docs: DataFrame, overlap: Overlap, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each group, the one with the
    smallest id, and with all their columns."""

    def kept_ids() -> DataFrame:
        groups = near_duplicate_groups(docs, overlap, id_col, text_col)
        return groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("__id"))

    kept = stored_result(kept_ids, "first-near-copies")
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("__id")), "left_semi")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicate_groups(corpus_table(spark, folder, "documents"))

"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row becomes a leaf.  The leaves of a group, in order, are hashed in runs
of FANOUT until one node is left, the group's root; the group roots, in order,
are hashed the same way into the root of the dataset.  A row's proof holds the
siblings that it meets on its way up, so that anyone with the row, its proof
and the root can tell whether the row was changed.

A node's place among its siblings is a digit of its leaf's rank.  Rows are
dealt by blocks of a few digits once; then one digit after the other is
grouped away, each parent holding the structs of its children.  Taking the
structs apart again from the top hands every leaf its siblings.  Only the
rows of whole blocks are joined with the path above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, stored

#: Nodes hashed together.
FANOUT = 2
#: Most levels of the tree that are built within one block of FANOUT ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
#: What a proof holds for each level: the node's place in its run, and the other nodes of the run.
PROOF = "array<struct<place: int, siblings: array<string>>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each preceded by its length in bytes, so that
    no two rows of different values are joined into the same text.  A null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def parent(node: Column, level: Column) -> Column:
        before = F.slice(level.siblings, F.lit(1), level.place)
        after = F.slice(level.siblings, level.place + 1, F.size(level.siblings))
        return digest(F.array_join(before, ""), node, F.array_join(after, ""))

    return F.aggregate(proof, leaf, parent)


def _numbered(nodes: DataFrame) -> tuple[DataFrame, int]:
    """``nodes`` (group, id, hash, held) with their rank in their group by
    (id, hash), from 0, and the group's size; also the largest such size.

    The rows are sorted over all tasks and stored with their place in their
    task's part; the parts' row counts then tell how many rows precede each part.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_first(c) for c in ("group", "id", "hash")]
    placed = nodes.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = stored(placed.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "manifest_order")
    runs = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    runs = runs.select(
        F.col("group").alias("run_group"),
        F.col("part").alias("run_part"),
        (F.sum("rows").over(group.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(group).alias("size"),
    )
    largest = runs.agg(F.max("size")).first()[0] or 0
    same = F.col("group").eqNullSafe(F.col("run_group")) & (F.col("part") == F.col("run_part"))
    ranked = placed.join(runs, same).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.select("group", "size", "rank", "hash", "held"), largest


def _rolled(nodes: DataFrame, levels: range) -> DataFrame:
    """Blocks of ``nodes`` (group, size, rank, hash, held), which stand at the
    first of ``levels`` above the leaves: rank and hash of each block's root,
    and its children as nested structs."""
    digits = [f"digit{i}" for i in range(len(levels))]
    places = [(F.floor(F.col("rank") / FANOUT**i) % FANOUT).cast("int").alias(d) for i, d in enumerate(digits)]
    block = F.floor(F.col("rank") / FANOUT ** len(levels)).alias("rank")
    rows = nodes.select("group", "size", block, "hash", "held", *places).repartition("group", "rank")
    for i, (level, digit) in enumerate(zip(levels, digits, strict=True)):
        # Rows of a block stay in their task, as the keys always hold the block's.
        children = F.collect_list(F.struct(F.col(digit).alias("place"), "hash", "held"))
        children = F.array_sort(children, lambda a, b: a.place - b.place)
        rows = rows.groupBy("group", "size", "rank", *digits[i + 1 :]).agg(children.alias("held"))
        joined = digest(F.array_join(F.col("held.hash"), ""))
        rows = rows.withColumn("hash", F.when(F.col("size") > FANOUT**level, joined).otherwise(F.col("held")[0]["hash"]))
    return rows


def _unrolled(blocks: DataFrame, levels: range) -> DataFrame:
    """The nodes that ``_rolled`` put into ``blocks``, each with its siblings
    put before the ``proof`` of its block."""

    def with_siblings(child: Column, place: Column) -> Column:
        siblings = F.filter("held.hash", lambda _, other: other != place)
        return F.struct(child.hash.alias("hash"), child.held.alias("held"), F.struct(place.alias("place"), siblings.alias("siblings")).alias("step"))

    rows = blocks
    added = [c for c in blocks.columns if c not in ("group", "size", "rank", "hash", "held", "proof")]
    for level in reversed(levels):
        rows = rows.select("group", "size", "rank", "proof", *added, F.explode(F.transform("held", with_siblings)).alias("child"))
        rows = rows.select(
            "group",
            "size",
            (F.col("rank") * FANOUT + F.col("child.step.place")).alias("rank"),
            "child.hash",
            "child.held",
            F.when(F.col("size") > FANOUT**level, F.concat(F.array("child.step"), "proof")).otherwise(F.col("proof")).alias("proof"),
            *added,
        )
    return rows


def _with_proofs(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame], level: int = 0) -> DataFrame:
    """``nodes`` (group, size, rank, hash, held) with what ``finish`` adds to the
    root of their group, and their siblings put before its ``proof``.
    ``largest`` is the number of nodes of the largest group."""
    if largest <= 1:
        return finish(nodes)
    height = next(k for k in range(1, BLOCK_LEVELS + 1) if k == BLOCK_LEVELS or FANOUT**k >= largest)
    levels = range(level, level + height)
    blocks = stored(_rolled(nodes, levels), "manifest_blocks")
    tops = blocks.select("group", "size", "rank", "hash", F.lit(None).cast("string").alias("held"))
    above = _with_proofs(tops, -(-largest // FANOUT**height), finish, levels.stop)
    above = above.drop("size", "hash", "held").withColumnsRenamed({"group": "above_group", "rank": "above_rank"})
    same = F.col("group").eqNullSafe(F.col("above_group")) & (F.col("rank") == F.col("above_rank"))
    return _unrolled(blocks.join(above, same).drop("above_group", "above_rank"), levels)


def _join_groups(roots: DataFrame) -> DataFrame:
    """Adds the root over all groups, and each group's proof in it, to the
    groups' ``roots``."""
    groups, count = _numbered(roots.select(F.lit(0).alias("group"), F.col("group").alias("id"), "hash", F.struct(*roots.columns).alias("held")))
    top = _with_proofs(groups, count, lambda root: root.withColumns({"root": F.col("hash"), "proof": F.array().cast(PROOF)}))
    return top.select("held.*", F.col("held.hash").alias("subroot"), "root", "proof")


def build_manifest(leaves: DataFrame, id_col: str, group_col: str, leaf_col: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` added, replacing
    columns of these names.

    Rows are ordered by id (null first), then by leaf; groups by their value as
    text, null first.  A null group is a group like any other.  Repeated rows
    are leaves of their own, each with its own proof.  An empty table gives no
    rows.  Only ids, digests and the other columns of ``leaves`` are moved, so
    long texts are best left out of it.
    """
    kept = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "proof")))
    nodes = leaves.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"), kept.alias("held"))
    return _with_proofs(*_numbered(nodes), _join_groups).select("held.*", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents by language, checked against rows of
    which every seventh, by a hash of its id, had a character count changed."""
    docs = corpus_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    told = F.col("n_chars").cast("decimal(20, 0)") + F.when(changed, 1).otherwise(0)

    def leaf(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), leaf(told).alias("found_leaf"))
    manifest = build_manifest(stored(leaves, "manifest_leaves"), "doc_id", "lang", "leaf")
    siblings = F.array_join(F.flatten(F.col("proof.siblings")), "")
    checked = manifest.withColumn("folded_root", folded(F.col("found_leaf"), F.col("proof")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

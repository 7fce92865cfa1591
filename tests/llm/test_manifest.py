"""The Merkle manifest against a tree built by hand."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketprep.llm import manifest
from marketprep.llm.manifest import build_manifest, folded, leaf_digest


def joined(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joined(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaves(spark, rows):
    return spark.createDataFrame(rows, "id long, lang string, leaf string, root string, hash int").repartition(3)


@pytest.mark.parametrize("block_levels", [1, 8])
def test_roots_and_proofs_match_a_tree_built_by_hand(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    sizes = {None: 1, "": 2, "a": 7, "b": 9}
    rows = [(i, lang, f"{lang}{i:03}", "x", i) for lang, n in sizes.items() for i in range(n)]
    found = build_manifest(leaves(spark, rows), "id", "lang", "leaf").withColumn("top", folded(F.col("leaf"), F.col("proof"))).collect()
    subroots = {lang: root_of([f"{lang}{i:03}" for i in range(n)]) for lang, n in sizes.items()}
    root = root_of(list(subroots.values()))
    assert len(found) == len(rows)
    assert {(r.lang, r.subroot) for r in found} == set(subroots.items())
    assert {r.root for r in found} == {r.top for r in found} == {root}
    assert all(r.hash == r.id for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    found = build_manifest(leaves(spark, [(i, "a", str(i), None, 0) for i in range(5)]), "id", "lang", "leaf")
    assert found.where(folded(F.lit("changed"), F.col("proof")) == F.col("root")).isEmpty()


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(None, "a", "n", None, 0), (1, "a", "s", None, 0), (1, "a", "s", None, 0)]
    found = build_manifest(leaves(spark, rows), "id", "lang", "leaf").collect()
    assert [r.root for r in found] == [root_of(["n", "s", "s"])] * 3
    assert build_manifest(leaves(spark, []), "id", "lang", "leaf").isEmpty()


def test_leaves_tell_nulls_lengths_and_values_apart(spark):
    long = "é" * 100_000
    rows = spark.createDataFrame([(None, "-"), ("a", "bc"), ("ab", "c"), ("", long)], "a string, b string")
    found = [r[0] for r in rows.select(leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [joined([t]) for t in ("-1:-", "1:a2:bc", "2:ab1:c", f"0:200000:{long}")]

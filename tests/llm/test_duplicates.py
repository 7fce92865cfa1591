"""Duplicate operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from marketprep.llm import near_duplicates
from marketprep.llm.byte_repeats import without_repeated_strings
from marketprep.llm.corpus import sieved, stored, stored_result
from marketprep.llm.exact_duplicates import duplicate_groups, without_duplicates
from marketprep.llm.near_duplicates import COPIES, Overlap, all_pairs, near_duplicate_groups, shared_lists, shingles, short_lists, sketch
from marketprep.llm.word_repeats import without_repeated_passages


def test_exact_duplicates_keep_the_longest_then_the_first(table):
    docs = table([(1, "a b"), (2, "a  b"), (3, "ab"), (4, None), (5, " \n"), (6, "c"), (6, "c"), (None, "c")])
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in duplicate_groups(docs).collect()}
    assert groups == {(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 5, 2), (5, 5, 2), (6, 6, 3), (None, 6, 3)}
    assert duplicate_groups(table([])).count() == 0


def test_a_repeated_row_stays_once(spark, table, tmp_path):
    table([(6, "c"), (6, "c"), (7, "d")]).write.parquet(str(tmp_path / "docs"))
    kept = without_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert sorted(r.doc_id for r in kept) == [6, 7]


def test_rows_stay_the_same_when_files_are_split_anew(spark, table, tmp_path):
    table([*((i, "c") for i in range(30)), (90, "d")]).write.parquet(str(tmp_path / "docs"))
    kept = without_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    settings = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert sorted(r.doc_id for r in kept.collect()) == [0, 90]
    finally:
        for name in settings:
            spark.conf.unset(name)


def passages(seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choices("ab c", k=n)) for n in (380, 401, 450, 2000)] + ["x" * 900, " y" * 50]
    rows = [(i, "".join(rng.choice(parts)[rng.randint(0, 50) :] + rng.choice(["", "é", f"Q {i} "]) for _ in range(rng.randint(0, 4)))) for i in range(80)]
    return [*rows, (900, None), (901, ""), (902, "long " * 20000)]


def test_repeated_byte_strings_match_brute_force(table):
    rows = passages(1)
    seen = Counter(t.encode()[s : s + 400] for _, t in rows if t for s in range(len(t.encode()) - 399))
    for row in without_repeated_strings(table(rows)).collect():
        content = (dict(rows)[row.doc_id] or "").encode()
        gone = bytearray(len(content))
        for s in range(len(content) - 399):
            if seen[content[s : s + 400]] > 1:
                gone[s : s + 400] = b"\1" * 400
        assert bytes(row.kept) == bytes(b for b, g in zip(content, gone, strict=True) if not g), row.doc_id
    assert without_repeated_strings(table([])).count() == 0


def test_repeated_words_match_brute_force(table):
    rows, seen, expected = passages(2), set(), {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
    assert {r.doc_id: r.kept for r in without_repeated_passages(table(rows)).collect()} == expected


def test_near_duplicates_match_brute_force(table):
    rng = random.Random(3)
    bases = [[f"w{rng.randrange(50)}" for _ in range(rng.choice([3, 6, 40, 200]))] for _ in range(15)]
    rows = []
    for i in range(200):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, (" " if i % 2 else "\n").join(words)))
    rows += [(900, None), (901, " "), (902, "A"), (903, "a")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = near_duplicate_groups(table(rows), COPIES).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in sets.items()}


def test_near_copies_below_the_threshold_meet_once(spark, table):
    """Notices made up for the test: forty of one frame, and two of another that share most lists."""
    rng = random.Random(5)
    frame = [f"w{k}" for k in range(400)]
    rows = []
    for i in range(40):
        words = list(frame)
        for at in rng.sample(range(0, 400, 8), 12):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    rows += [(40 + i, " ".join(f"v{k}" for k in range(i, 200))) for i in range(2)]
    sets = {i: shingles(text, COPIES.words) for i, text in rows}
    described = [(i, short_lists(keys, COPIES).view("int64").tolist(), len(keys), *sketch(keys).tolist()) for i, keys in sets.items()]
    described = spark.createDataFrame(described, "set long, lists array<long>, n long, s0 long, s1 long, s2 long, s3 long")
    lists = shared_lists(described)
    members = {}
    for row in lists.collect():
        members.setdefault(row["list"], set()).add(row["set"])
    assert len(members) == len({frozenset(m) for m in members.values()})

    postings = {i: set(row) for i, row in ((r["set"], r["lists"]) for r in described.collect())}
    meeting = {(a, b) for a in sets for b in sets if a < b and postings[a] & postings[b]}
    about = described.select("set", F.lit(0).alias("document"), "n", "s0", "s1", "s2", "s3")
    anything = Overlap(words=4, percent=0)
    pairs = [(r.a, r.b) for r in all_pairs(lists, about.select("set", F.col("set").alias("label")), about, anything).collect()]
    assert set(pairs) == meeting
    assert len(pairs) < 1.5 * len(meeting)


def test_long_texts_that_share_a_part_make_no_pairs(table, monkeypatch):
    """Texts made up for the test: long ones with more than half in common, which is not enough."""
    rng = random.Random(7)
    shared = " ".join(f"s{k}" for k in range(600))
    rows = [(i, " ".join([*(f"w{rng.randrange(10**6)}" for _ in range(400)), shared])) for i in range(30)]
    made = []
    monkeypatch.setattr(near_duplicates, "all_pairs", lambda *given: made.append(all_pairs(*given)) or made[-1])
    found = near_duplicate_groups(table(rows), Overlap(words=5, percent=80)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert made[0].count() == 0


def test_a_sieve_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.hash("id").alias("tag"))
    wanted = rows.where("id % 100 = 0").select("tag")
    kept = {r.id for r in sieved(rows, wanted, "tag").collect()}
    assert set(range(0, 20_000, 100)) <= kept
    assert len(kept) < 300
    assert sieved(rows, wanted.limit(0), "tag").isEmpty()


def test_only_the_result_of_stored_steps_stays(spark):
    steps = []

    def compute():
        steps.append(stored(spark.range(10), "first-step"))
        return steps[0].where("id > 6")

    outside = stored(spark.range(3), "kept-table")
    assert sorted(r.id for r in stored_result(compute, "result").collect()) == [7, 8, 9]
    (file,) = {f.rsplit("/", 1)[0].removeprefix("file://") for f in steps[0].inputFiles()}
    assert not os.path.exists(file)
    assert outside.count() == 3

"""Hard negatives for training embeddings: rows of another label that score
almost as high against an anchor as its positives do.

Scores are inner products of rounded vectors, so they are whole numbers and
comparisons are exact.  Every anchor is compared with every row, in blocks: a
task takes a bounded number of anchors and a bounded number of rows.

Within a task the anchors form a minimum spanning tree.  Rows are scored
against its root; for any other anchor, a row's score can differ from the one
at the parent anchor by no more than the distance between both anchors times
the row's length.  Only rows whose bounds reach into the window where a result
can lie are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, stored

#: Rows and anchors that one task compares, and the anchors of one spanning tree.
ROWS, ANCHORS, TREE = 20_000, 10_000, 250
#: Positives of an anchor, and negatives returned for each of them.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this many hundredths of the positive.
LEAST_PERCENT = 80
#: Whole numbers up to this size are exact as floating-point numbers.
EXACT = 2**53


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Edges (parent, child, distance) of a minimum spanning tree from point 0,
    each parent reached before its children."""
    near = np.linalg.norm(points - points[0], axis=1)
    parent = np.zeros(len(points), int)
    left = np.ones(len(points), bool)
    left[0] = False
    for _ in range(len(points) - 1):
        child = int(np.where(left, near, np.inf).argmin())
        yield int(parent[child]), child, float(near[child])
        left[child] = False
        distance = np.linalg.norm(points - points[child], axis=1)
        closer = distance < near
        near[closer], parent[closer] = distance[closer], child


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    wide = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(wide, vectors, strict=True):
        row[: len(v)] = v
    return wide


def _products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.abs(rows).sum(axis=1).max(initial=0) * np.abs(anchor).max(initial=0) < EXACT:
        return (rows @ anchor).astype(np.int64)
    whole = [int(x) for x in anchor]
    return np.array([sum(int(x) * a for x, a in zip(row, whole, strict=True)) for row in rows], np.int64)


def _scores(rows: np.ndarray, anchors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its place, the rows chosen for it and their exact scores.

    ``wanted(anchor, low, high)`` chooses rows by the bounds of their scores.
    """
    lengths = np.linalg.norm(rows, axis=1)
    low = high = _products(rows, anchors[0]).astype(float)
    chosen = np.flatnonzero(wanted(0, low, high))
    yield 0, chosen, _products(rows[chosen], anchors[0])
    edges = list(spanning_tree(anchors))
    waiting = np.bincount([parent for parent, _, _ in edges], minlength=len(anchors))
    known = {0: (low, high)}
    for parent, child, distance in edges:
        # The margin covers what rounding takes from distances and lengths.
        reach = distance * lengths * (1 + 1e-9) + 1e-6
        low, high = known[parent][0] - reach, known[parent][1] + reach
        chosen = np.flatnonzero(wanted(child, low, high))
        scores = _products(rows[chosen], anchors[child])
        yield child, chosen, scores
        low[chosen] = high[chosen] = scores
        if waiting[child]:
            known[child] = low, high
        waiting[parent] -= 1
        if not waiting[parent]:
            del known[parent]


def _kth_best(values: np.ndarray, k: int) -> float:
    """The k-th largest value, or minus infinity if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones, smaller ids come first."""
    return np.lexsort((ids, -scores))[:k]


def _trees(rows: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, pd.DataFrame]]:
    """Vectors of the rows and of the anchors of one tree after the other."""
    if len(rows) and len(anchors):
        both = _matrix(pd.concat([rows["vector"], anchors["vector"]], ignore_index=True))
        for start in range(0, len(anchors), TREE):
            part = anchors.iloc[start : start + TREE]
            yield both[: len(rows)], both[len(rows) + start :][: len(part)], part


def _find_positives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    """The best rows of each anchor's own label among the rows of one task."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for vectors, points, tree in _trees(rows, anchors):
        own, label = tree["id"].to_numpy(), tree["label"].to_numpy()

        def wanted(a: int, low: np.ndarray, high: np.ndarray, own: np.ndarray = own, label: np.ndarray = label) -> np.ndarray:
            alike = (labels == label[a]) & (ids != own[a])
            return alike & (high >= _kth_best(low[alike], POSITIVES))

        for a, chosen, scores in _scores(vectors, points, wanted):
            best = _first(ids[chosen], scores, POSITIVES)
            found += zip([own[a]] * len(best), ids[chosen][best], scores[best], strict=True)
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def _find_negatives(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
    """The best rows of other labels in the window below each positive, among
    the rows of one task."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    found = []
    for vectors, points, tree in _trees(rows, anchors):
        own, label = tree["id"].to_numpy(), tree["label"].to_numpy()
        goals = [np.array([p["positive_score"] for p in positives]) for positives in tree["positives"]]

        def wanted(a: int, low: np.ndarray, high: np.ndarray, own: np.ndarray = own, label: np.ndarray = label, goals: list = goals) -> np.ndarray:
            other = (labels != label[a]) & (ids != own[a])
            chosen = np.zeros(len(other), bool)
            for goal in np.unique(goals[a]):
                # Rows surely below the positive set a limit that others must be able to reach.
                least = max(goal * LEAST_PERCENT / 100 - 1e-6, _kth_best(low[other & (high <= goal)], NEGATIVES))
                chosen |= other & (high >= least) & (low <= goal)
            return chosen

        for a, chosen, scores in _scores(vectors, points, wanted):
            for rank, positive in enumerate(tree["positives"].iloc[a]):
                goal = int(positive["positive_score"])
                inside = np.flatnonzero((scores <= goal) & (scores >= -(-goal * LEAST_PERCENT // 100)))
                best = inside[_first(ids[chosen][inside], scores[inside], NEGATIVES)]
                found += [(own[a], rank, positive["positive_id"], goal, n, s) for n, s in zip(ids[chosen][best], scores[best], strict=True)]
    return pd.DataFrame(found, columns=["anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """For each anchor and each of its POSITIVES best rows of the same label,
    the NEGATIVES best rows of other labels that score at most as high as the
    positive and at least LEAST_PERCENT hundredths of it.

    ``vector_col`` holds whole numbers, and ids are whole numbers.  Rows with a
    null id, label, vector or component take no part.  Vectors of different
    lengths are compared as if the shorter one ended in zeros.  Repeated rows
    count each for itself, but a row never meets its own id, and of repeated
    anchors the one with the smallest label and vector is taken.  An anchor
    without positives, or an empty table, gives no rows.
    """
    whole = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
    used = vectors.where(whole).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    used = stored(used, "negatives_rows")
    size = used.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, groups = -(-size.rows // ROWS) or 1, -(-size.anchors // ANCHORS) or 1

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = used.select("id", "label", "vector", (F.monotonically_increasing_id() % blocks).cast("int").alias("block")).withColumn("group", everywhere(groups))
    anchors = used.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def compared(anchors: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        dealt = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", everywhere(blocks))
        return rows.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInPandas(find, schema)

    def ranked(df: DataFrame, keys: list[str], kind: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    positives = ranked(compared(anchors, _find_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", POSITIVES)
    listed = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    negatives = compared(
        stored(anchors.join(listed, "id"), "negatives_anchors"),
        _find_negatives,
        "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return ranked(negatives, ["anchor_id", "place"], "negative", NEGATIVES).drop("place")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where every seventh row
    bears a wrong label, as in data that people have labelled."""
    rows = corpus_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector"))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, "vec_id", "vector", "label")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

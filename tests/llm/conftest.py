"""Fixtures for the corpus operators; Python workers need the package on their path."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path[:0] = [ROOT]
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text) pairs, with columns whose names clash with the operators' own."""

    def make(rows):
        rows = [(i, t, "x", 1, 2.0) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, id int, score double").repartition(3)

    return make

"""From raw documents to token ids for language-model training.

Each stage reads what the one before has kept, from files in the cluster's
shared folder, so a lost executor costs a few tasks and not earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketprep.llm import benchmark_leaks, exact_duplicates, language, near_duplicates, piece_transducer
from marketprep.llm.corpus import corpus_table, stored

#: Documents are near copies when they share 80 % of their five-word shingles.
NEAR_COPIES = near_duplicates.Overlap(words=5, percent=80)
#: A document is rejected when no language has more than half of the likelihood.
LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; those without letters go."""
    model = language.fit_language_model(docs)
    found = language.identify_languages(docs, model)
    return found.where((found.lang_pred != language.UNDETERMINED) & (found.score > LANGUAGE_SCORE)).select(docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.without_duplicates(docs)


def first_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs, NEAR_COPIES)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return benchmark_leaks.without_leaks(docs, corpus_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document that is left."""
    return piece_transducer.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact_duplicates", first_copies),
    ("near_duplicates", first_near_copies),
    ("benchmark_leaks", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)

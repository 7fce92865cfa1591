"""Language identification: known words first, character n-grams for the rest.

A word that the training texts hold is scored by its log frequency in each
language.  An unseen word falls back to its longest known character n-grams,
from four characters down to one, at a fixed cost for each step down.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, text_batches

UNDETERMINED = "und"
#: About how many labelled documents of each language the model is fitted on,
#: chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Most frequent words, and n-grams of each length, kept for each language.
MODEL_ENTRIES = 30_000
LONGEST_GRAM = 4
BACKOFF = np.log(0.4)
#: Words whose scores are remembered per Python worker.
WORD_MEMORY = 500_000
WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    words = WORDS.findall(text.lower())
    if words and not "".join(words).isalpha():  # the pattern takes superscripts and fractions for letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each batch with their frequency by language."""
    for batch, texts in text_batches(batches, "text"):
        words: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
            words.setdefault(lang, Counter()).update(words_of(text))
        rows = [(lang, word, k) for lang, counts in words.items() for word, k in counts.items()]
        langs, found, times = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.string()), pa.array(times, pa.int64())], ["lang", "word", "k"])


def _with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted words (n = 0) and the n-grams in them with their frequency by language."""
    for batch in batches:
        rows: Counter = Counter()
        for lang, word, k in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "k")), strict=True):
            rows[lang, 0, word] += k
            for n in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, n):
                    rows[lang, n, gram] += k
        langs, sizes, entries = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(entries, pa.string()), pa.array(rows.values(), pa.int64())],
            ["lang", "n", "entry", "k"],
        )


class LanguageModel:
    """Log frequencies of words and n-grams by language, from a table of
    (lang, n, entry, k)."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        place = {lang: i for i, lang in enumerate(self.languages)}
        self.tables: list[dict[str, np.ndarray]] = []
        for n in range(LONGEST_GRAM + 1):
            own = counts[counts["n"] == n]
            totals = own.groupby("lang")["k"].sum().reindex(self.languages, fill_value=0).to_numpy()
            table: dict[str, np.ndarray] = {}
            for lang, entry, k in zip(own["lang"], own["entry"], own["k"], strict=True):
                table.setdefault(entry, np.full(len(place), 0.5))[place[lang]] += k
            self.tables.append({e: np.log(v / (totals + 0.5 * len(table) + 1)) for e, v in table.items()})
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)))

    def word_score(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for n in range(LONGEST_GRAM, 0, -1):
            found = [v for g in grams(word, n) if (v := self.tables[n].get(g)) is not None]
            if found:
                return np.mean(found, axis=0) + BACKOFF * (LONGEST_GRAM + 1 - n)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        row = self.rows[word] = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.word_score(word)
        return row

    def __call__(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood, with the
        evidence of n words weighed as that of sqrt(n) independent ones."""
        words = words_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.rows) > WORD_MEMORY:
            self._forget()
        known = self.rows.get
        places = [r if (r := known(w)) is not None else self._row(w) for w in words]
        total = self.scores[places].sum(axis=0) / np.sqrt(len(words))
        share = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(1 / share.sum())


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about TRAINING_DOCUMENTS labelled rows of each language, or on
    all rows of a language that has fewer.

    Counting runs on Spark; what reaches the driver is bounded by
    MODEL_ENTRIES for each language and length.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)).alias("place")
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), place)
    sizes = rows.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.lit(TRAINING_DOCUMENTS) / F.col("documents")
    chosen = rows.join(F.broadcast(sizes), "lang").where(F.col("place") < share * 1_000_000).select("lang", "text")
    # Words are counted first, so that each is taken apart only once.
    words = chosen.mapInArrow(_count_words, "lang string, word string, k bigint").groupBy("lang", "word").agg(F.sum("k").alias("k"))
    counts = words.mapInArrow(_with_grams, "lang string, n int, entry string, k bigint").groupBy("lang", "n", "entry").agg(F.sum("k").alias("k"))
    frequent = Window.partitionBy("lang", "n").orderBy(F.desc("k"), "entry")
    kept = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= MODEL_ENTRIES)
    return LanguageModel(kept.drop("place").toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, replacing
    columns of these names.

    A text without letters, an empty and a null one are ``und`` with score 0.
    Nothing but the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value(t or "") for t in texts], columns=["lang", "score"])

    found = docs.withColumn("__found", identify(F.col(text_col)))
    return found.withColumn("lang_pred", F.col("__found.lang")).withColumn("score", F.col("__found.score")).drop("__found")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept away from training: a third, by its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on
    labelled documents that are not held out."""
    docs = corpus_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

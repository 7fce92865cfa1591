"""Toxicity of texts: a support vector machine over a subsequence string kernel.

Two words are alike when they share many subsequences of four letters; a
subsequence counts less the wider it is spread in a word.  So ``idxiot`` and
``iddiot`` stay close to ``idiot``.  Characters that are no letters are left
out (``i.d.i.o.t``), and letters that stand alone are joined (``i d i o t``).

The machine sees a word through its kernel values with a fixed set of landmark
words (the Nyström method), so that its size does not grow with the training
texts.  A text is as toxic as its most toxic word.  Training texts are labelled
sentences or longer texts: of a toxic one, only the word that tells most is
taken as toxic, and which word that is gets decided anew in each round.

Once trained, the machine is one weight for each subsequence of four letters,
so scoring takes time in proportion to the length of a text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, text_batches
from marketprep.llm.language import held_out

#: About how many labelled texts of each class the machine is trained on, chosen by a hash of their id.
TRAINING_TEXTS = 10_000
#: Landmark words, half of them from toxic texts; about as many disguised insults are added.
LANDMARKS = 256
#: How often the most telling word of each training text is chosen anew.
ROUNDS = 3
#: Training texts that are kept for turning margins into probabilities: one in so many.
CALIBRATION = 5
#: What each letter of a subsequence's spread multiplies its weight by, and the widest spread.
DECAY, WIDEST = 0.95, 6
#: Cost of margins against that of large weights in the machine.
COST = 100.0
#: Margin from which on a toxic text's word is taken for an insult that people disguise.
SURE = 0.9
#: Surplus of a word in toxic texts, in standard deviations, from which on it is taken for an insult.
KNOWN = 6.0
#: How often an insult is learned as it is, for each time with a character put in.
PLAIN = 20
#: From this score on, a text is called toxic.
TOXIC_SCORE = 0.7
#: Letters of a word from which on its subsequences are taken to repeat.
LONG = 20
#: Kinds of letters: 26 for a to z, the rest for other letters by their code point; 0 parts words.
KINDS = 32
#: Letters of a subsequence.
LETTERS = 4
#: Rows of a large array that are worked on at once, which bounds the driver's memory.
BLOCK = 4096
#: Places of its letters after the first one.
SPREADS = list(combinations(range(1, WIDEST), LETTERS - 1))


@cache
def _kinds() -> np.ndarray:
    """Kind of each character below U+10000; KINDS for those that are left out."""
    kinds = np.full(1 << 16, KINDS, np.uint8)
    for code in range(1 << 16):
        if chr(code).isalpha():
            kinds[code] = code - 96 if 97 <= code <= 122 else 27 + code % (KINDS - 27)
        elif chr(code).isspace():
            kinds[code] = 0
    return kinds


class Words:
    """The words of some texts, as one array of letter kinds."""

    def __init__(self, texts: list[str]):
        lowered = [t.lower() for t in texts]
        # Two spaces before each text: joining lone letters never crosses texts.
        self.joined = "".join(f"  {t}" for t in lowered) + "  "
        codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[np.minimum(codes, 0xFFFF)]
        first = np.zeros(len(codes), bool)
        first[np.cumsum([0, *(len(t) + 2 for t in lowered[:-1])])[: len(texts)]] = True
        kept = np.flatnonzero(kinds != KINDS)
        gap = kinds[kept] == 0
        lone = np.zeros(len(kept), bool)
        lone[2:-2] = gap[:-4] & ~gap[1:-3] & gap[2:-2] & ~gap[3:-1] & gap[4:]
        self.places = kept[~lone]
        self.letters = kinds[self.places].astype(np.int32)
        gaps = np.flatnonzero(self.letters == 0)
        #: Gap before each word, and after it.
        self.before, self.after = gaps[:-1], gaps[1:]
        #: First word of each text; a text has at least one, which may be empty.
        self.texts = np.searchsorted(self.before, np.flatnonzero(first[self.places]))
        self.lengths = self.after - self.before - 1

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each spread: the code of the subsequence that starts at each
        place, whether it lies in one word (with the gaps at its ends), and its weight."""
        letters = self.letters
        inside = letters != 0
        for places in SPREADS:
            last = places[-1]
            n = max(len(letters) - last, 0)
            codes = letters[:n]
            for place in places:
                codes = codes * KINDS + letters[place : n + place]
            whole = inside[1 : n + 1].copy()
            for k in range(2, last):
                whole &= inside[k : n + k]
            yield codes, whole, DECAY ** (last + 1)

    def norms(self) -> np.ndarray:
        """What each word's vector is divided by: its length if all subsequences
        are different, and more for words of over LONG letters, which repeat some."""
        squares = sum(DECAY ** (2 * last + 2) * np.maximum(self.lengths + 2 - last, 0) for *_, last in SPREADS)
        return np.sqrt(np.maximum(squares, 1e-9) * np.maximum(self.lengths / LONG, 1))

    def vectors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' scaled vectors, as (word, subsequence, weight) of their entries."""
        rows, columns, weights = [], [], []
        norms = self.norms()
        for codes, whole, weight in self.subsequences():
            at = np.flatnonzero(whole)
            word = np.searchsorted(self.before, at, "right") - 1
            rows.append(word)
            columns.append(codes[at])
            weights.append(weight / norms[word])
        return np.concatenate(rows), np.concatenate(columns), np.concatenate(weights)

    def word(self, i: int) -> str:
        return self.joined[self.places[self.before[i]] + 1 : self.places[self.after[i]]].strip()


class ToxicityModel:
    """A weight for each subsequence, and how margins become scores."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.bias, self.slope, self.shift = weights, bias, slope, shift

    def margins(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """Margin of each text's most toxic word, and the word.  A text
        without letters has that of a word that shares nothing with any landmark."""
        words = Words(texts)
        sums = np.zeros(len(words.letters), np.float32)
        for codes, whole, weight in words.subsequences():
            sums[: len(codes)] += np.where(whole, self.weights[codes], 0) * np.float32(weight)
        margins = np.add.reduceat(sums, words.before) / words.norms()
        margins = np.where(words.lengths > 0, margins, -np.inf)
        best = np.maximum.reduceat(margins, words.texts)
        ends = [*words.texts[1:], len(margins)]
        found = [words.word(a + int(margins[a:b].argmax())) for a, b in zip(words.texts, ends, strict=True)]
        return np.where(np.isfinite(best), best, 0) + self.bias, found

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def _one_by_one(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of single words, rows numbered as in ``words``."""
    found = Words(words)
    row, column, weight = found.vectors()
    text = np.searchsorted(found.texts, row, "right") - 1
    return text, column, weight


def with_insertions(words: set[str]) -> list[str]:
    """The words with one of their letters doubled, or with a foreign one put in."""
    return sorted({word[:i] + extra + word[i:] for word in words for i in range(1, len(word)) for extra in (word[i], "x")})


def train_machine(landmarks: list[str], words: list[str], toxic: np.ndarray) -> ToxicityModel:
    """The machine that parts toxic ``words`` from others, both classes weighing the same.

    Repeated words are one example that weighs as much as all of them.
    """
    examples = Counter(zip(words, toxic.tolist(), strict=True))
    words, toxic = [w for w, _ in examples], np.array([t for _, t in examples])
    times = np.array(list(examples.values()), float)
    row, column, weight = _one_by_one(landmarks)
    used, column = np.unique(column, return_inverse=True)
    table = np.zeros((len(used), len(landmarks)), np.float32)
    np.add.at(table, (column, row), weight)
    blocks = [slice(start, start + BLOCK) for start in range(0, len(used), BLOCK)]
    values, vectors = np.linalg.eigh(sum(part.T @ part for part in (table[b].astype(float) for b in blocks)))
    kept = values > 1e-6 * values.max()
    scaled = vectors[:, kept] / np.sqrt(values[kept])

    row, column, weight = _one_by_one(words)
    place = np.minimum(np.searchsorted(used, column), len(used) - 1)
    shared = np.flatnonzero(used[place] == column)
    likeness = np.zeros((len(words), len(landmarks)))
    for start in range(0, len(shared), BLOCK):
        part = shared[start : start + BLOCK]
        np.add.at(likeness, row[part], table[place[part]] * weight[part, None])
    x = np.zeros((len(words), scaled.shape[1] + 1), np.float32)
    x[:, :-1] = likeness @ scaled
    x[:, -1] = 1
    y = np.where(toxic, 1.0, -1.0)
    share = COST * times / np.where(toxic, times[toxic].sum(), times[~toxic].sum()) * times.sum() / 2
    solution = np.zeros(x.shape[1])
    ridge = np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    active = np.ones(len(y), bool)
    # Newton steps on the squared hinge loss: least squares over the examples within the margin.
    for _ in range(30):
        left, right = ridge.copy(), np.zeros(len(ridge))
        for start in range(0, len(y), 4096):
            part = start + np.flatnonzero(active[start : start + 4096])
            own = x[part].astype(float)
            weighed = own * share[part, None]
            left += weighed.T @ own
            right += weighed.T @ y[part]
        solution = np.linalg.solve(left, right)
        now = y * (x @ solution) < 1
        if (now == active).all():
            break
        active = now
    weights = np.zeros(KINDS**LETTERS, np.float32)
    told = scaled @ solution[:-1]
    weights[used] = np.concatenate([table[b].astype(float) @ told for b in blocks])
    return ToxicityModel(weights, float(solution[-1]))


def retrain(landmarks: list[str], known: set[str], harmless: set[str], telling: np.ndarray, toxic: np.ndarray, margins: np.ndarray) -> ToxicityModel:
    """The machine trained on the most telling word of each text.

    The words of harmless texts are added to ``harmless`` and stay examples in
    later rounds.  ``known`` insults, and those that the machine was sure of,
    are also learned with inserted characters.
    """
    harmless.update(telling[~toxic].tolist())
    insults = telling[toxic].tolist()
    sure = (known | {w for w, m in zip(insults, margins[toxic], strict=True) if m >= SURE}) - harmless
    words = [*insults, *sorted(sure) * PLAIN, *with_insertions(sure), *sorted(harmless)]
    return train_machine(landmarks, words, np.arange(len(words)) < len(words) - len(harmless))


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities,
    if toxic texts were as common as others."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    share = np.where(toxic, 1 / max(n1, 1), 1 / max(n0, 1)) * len(toxic) / 2
    goal = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, curve = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -500, 500)))
        slope = x.T @ (share * (p - goal)) + 1e-3 * curve
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        curve = curve - step * min(1, 2 / np.abs(step).max(initial=1e-9))
    return float(curve[0]), float(curve[1])


def _telling_words(labelled: DataFrame, model: ToxicityModel) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Most toxic word, label, margin and calibration flag of each training text."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            margins, words = shared.value.margins(texts)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("kept"), pa.array(margins, pa.float64()), pa.array([w[:100] for w in words])], ["toxic", "kept", "margin", "word"])

    found = labelled.mapInArrow(tell, "toxic boolean, kept boolean, margin double, word string").toPandas()
    found = found.sort_values(["word", "toxic", "margin"])
    return found["word"].tolist(), found["toxic"].to_numpy(bool), found["margin"].to_numpy(float), found["kept"].to_numpy(bool)


def choose_training(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """Ids and labels of about TRAINING_TEXTS rows of each class, or of all rows of a smaller class."""
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)).alias("place")
    rows = labels.where(F.col(label_col).isin(0, 1)).select(id_col, (F.col(label_col) == 1).alias("toxic"), place)
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), TRAINING_TEXTS / sizes.get(True, 1)).otherwise(TRAINING_TEXTS / sizes.get(False, 1))
    return rows.where(F.col("place") < share * 1_000_000)


def fit_toxicity_model(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (text, toxic, place): a bounded number of texts, of
    which what reaches the driver is one word each.

    Without texts of both classes nothing can be told apart, and the model
    gives every text the share of toxic ones (0 without any).
    """
    rows = labelled.select("text", "toxic", (F.col("place") % CALIBRATION == 0).alias("kept"))
    words = rows.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")).where(F.length("word").between(3, 40))
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(KINDS**LETTERS, np.float32), 0.0, 0.0, 500.0 if True in sizes else -500.0)
    surplus = F.sum(F.when(F.col("toxic"), 1 / sizes[True]).otherwise(-1 / sizes[False])) * (sizes[True] * sizes[False]) ** 0.5
    # Surplus in toxic texts, in standard deviations of what chance gives a word of that frequency.
    counts = words.groupBy("word").agg((surplus / F.sqrt(F.count("*"))).alias("surplus"))
    likely = counts.orderBy(F.desc("surplus"), "word").limit(LANDMARKS // 2).collect()
    insults = [r.word for r in likely]
    others = [r.word for r in counts.where("surplus <= 0").orderBy(F.xxhash64("word"), "word").limit(LANDMARKS // 2).collect()]
    landmarks = [*insults, *others]
    model = train_machine(landmarks, landmarks, np.arange(len(landmarks)) < len(insults))
    harmless, known = set(others), {r.word for r in likely if r.surplus >= KNOWN}
    landmarks += with_insertions(known)[:: max(1, len(with_insertions(known)) // LANDMARKS)]
    for _ in range(ROUNDS):
        telling, toxic, margins, kept = _telling_words(rows, model)
        model = retrain(landmarks, known, harmless, *(np.asarray(a)[~kept] for a in (telling, toxic, margins)))
    _, toxic, margins, kept = _telling_words(rows.where("kept"), model)
    model.slope, model.shift = _calibrate(margins, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from TOXIC_SCORE on)
    and ``toxic_word`` (the text's most toxic word) added, replacing columns of
    these names.

    Null and empty texts, and those without letters, have no such word; their
    score is that of a word unlike any landmark.  Nothing but the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text_col):
            margins, words = shared.value.margins(texts)
            scores = shared.value.scores(margins)
            added = [pa.array(scores, pa.float64()), pa.array((scores >= TOXIC_SCORE).astype(np.int32)), pa.array([w or None for w in words], pa.string())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "score", "predicted", "toxic_word"])

    kept = [c for c in docs.columns if c not in ("score", "predicted", "toxic_word")]
    schema = docs.select(*kept).schema.add("score", "double").add("predicted", "integer").add("toxic_word", "string")
    return docs.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model fitted on labelled documents
    that are not held out."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    chosen = choose_training(corpus_table(spark, folder, "labels").where(~held_out()))
    # TRAINING_TEXTS bounds the ids, so that the documents need not be shuffled.
    model = fit_toxicity_model(docs.join(F.broadcast(chosen), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_word")

"""Exact token counts of every prefix of every document.

The counts answer truncation and budget questions later on without encoding
the text again: element k of ``prefix_tokens`` is the number of tokens that
the first k code points have on their own.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.llm.corpus import corpus_table, text_batches
from marketprep.llm.merges import PairMerges, RecentPairs

WORD_END = "</w>"
CONTEXT_LIMIT = 2048
#: Words between spaces, and the tokenizer's words, whose counts are remembered per Python worker.
WORD_MEMORY = 500_000
#: New words that are solved together, and how many bytes they have at most.
TOGETHER = 50_000
TOGETHER_BYTES = 32
CONTRACTIONS = ["'d", "'ll", "'m", "'re", "'s", "'t", "'ve"]
#: The tokenizer's words, in lower case, or the white space between them.
PIECES = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+")
WHITE_SPACE = regex.compile(r"\p{White_Space}")
NO_STEP = np.int32(0).tobytes()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PrefixCounter:
    """Counts tokens of all prefixes by dynamic programming over a word vocabulary.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer whose words
    carry an end mark, with lower-cased text in canonical composition.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.merges = PairMerges(lambda a, b: ranks.get((a, b), inf), self.symbols)
        #: The tokens; the last one is the start of a word.
        self.names = [*spec["model"]["vocab"], ""]
        self.pairs = RecentPairs(self.merges, self.names)
        self._compile_endings()
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self._solve(CONTRACTIONS)
        # A contraction is one word, but its own prefixes are not.
        totals = {c: int(np.frombuffer(self.pieces[c], np.int32).sum()) for c in CONTRACTIONS}
        self.contractions = {
            c: np.diff([0, 1, *[2] * (len(c) - 2), total]).astype(np.int32).tobytes() for c, total in totals.items()
        }
        self.pieces = dict(self.contractions)

    @staticmethod
    def symbols(token: str) -> list[str]:
        if token.endswith(WORD_END) and token != WORD_END:
            body = token.removesuffix(WORD_END)
            return [*body[:-1], body[-1] + WORD_END]
        return list(token)

    def _compile_endings(self) -> None:
        """The vocabulary as a machine that reads bytes backwards: its states are
        the endings of tokens, and an arc puts one more byte in front."""
        code = {letter: b for b, letter in enumerate(byte_letters())}
        #: The token that bytes are inside a word, and the one at its end.
        self.inside: dict[bytes, str] = {}
        self.closing: dict[bytes, str] = {}
        for token in self.names[:-1]:
            text = token.removesuffix(WORD_END) or token
            if code.keys() >= set(text):
                (self.inside if text == token else self.closing)[bytes(map(code.__getitem__, text))] = token
        tokens = self.inside.keys() | self.closing.keys()
        self.longest = max(map(len, tokens))
        endings = sorted({t[i:] for t in tokens for i in range(len(t) + 1)})
        states = {ending: i for i, ending in enumerate(endings)}
        arcs = np.array([(states[e[1:]] * 256 + e[0], i) for e, i in states.items() if e])
        self.arcs, self.targets = arcs[np.argsort(arcs[:, 0])].T.copy()
        place = {token: i for i, token in enumerate(self.names)}
        self.forms = np.array([[place.get(form.get(e), -1) for e in endings] for form in (self.inside, self.closing)])

    def _solve(self, words: list[str]) -> None:
        """Remember by how much each code point of sorted words of the tokenizer changes the count.

        All words advance together, one byte at a time.  Neighbours in order share
        beginnings; each beginning is solved once, in the row that has it first.
        Exactly one token can end a beginning, be it inside a word or a whole word.
        """
        spelled = [w.encode() for w in words]
        lengths = np.array([len(b) for b in spelled])
        count, size = len(words), lengths.max()
        text = np.frombuffer(b"".join([b.ljust(size + 1, b"\0") for b in spelled]), np.uint8).reshape(count, size + 1)
        within = np.arange(size) < lengths[:, None]
        new = np.ones((count, size), bool)
        new[1:] = np.logical_or.accumulate(text[1:, :size] != text[:-1, :size], axis=1)
        # A zero byte may belong to a word or follow it, so a longer word is never taken for known.
        new[1:] |= within[1:] & ~within[:-1]
        owner = np.maximum.accumulate(np.where(new, np.arange(count)[:, None], 0), axis=0)
        new &= within
        last = np.full((count, size + 1), len(self.names) - 1)
        total, closed = np.zeros((2, count, size + 1), np.int32)
        for end in range(1, size + 1):
            rows = np.flatnonzero(new[:, end - 1])
            active, state, reached = np.arange(len(rows)), np.zeros(len(rows), np.int64), []
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                key = state * 256 + text[rows[active], start]
                arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
                goes = self.arcs[arc] == key
                active, state = active[goes], self.targets[arc[goes]]
                if not len(active):
                    break
                reached.append((start, active, state))
            for form, counts in zip(self.forms, (total, closed), strict=True):
                missing = np.ones(len(rows), bool)
                for start, ends, state in reversed(reached):  # long tokens are the likely ones
                    token = form[state]
                    fits = (token >= 0) & missing[ends]
                    ends, token = ends[fits], token[fits]
                    before = owner[rows[ends], start - 1] if start else rows[ends]
                    fits = self.pairs.fit(last[before, start], token)
                    ends, token, before = ends[fits], token[fits], before[fits]
                    missing[ends] = False
                    counts[rows[ends], end] = total[before, start] + 1
                    if counts is total:
                        last[rows[ends], end] = token

        # A code point ends where no continuation byte follows.
        ends = within & (text[:, 1:] & 0xC0 != 0x80)
        row, place = np.nonzero(ends)
        steps = closed[owner[row, place], place + 1]
        steps[1:] -= np.where(row[1:] == row[:-1], steps[:-1], 0)
        found, stops = steps.tobytes(), (np.cumsum(ends.sum(axis=1)) * steps.itemsize).tolist()
        self.pieces.update(zip(words, map(found.__getitem__, map(slice, [0, *stops], stops)), strict=False))

    def _solve_long(self, word: str) -> None:
        """The same for one word of any length."""
        text, inside, closing, fits = word.encode(), self.inside, self.closing, self.merges.fits
        last, total, steps, before = [""], [0], array("i"), 0
        for end in range(1, len(text) + 1):
            inner, count, closed = "", 0, 0
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if not inner and token in inside and fits(last[start], inside[token]):
                    inner, count = inside[token], total[start] + 1
                if not closed and token in closing and fits(last[start], closing[token]):
                    closed = total[start] + 1
                if inner and closed:
                    break
            last.append(inner)
            total.append(count)
            if end == len(text) or text[end] & 0xC0 != 0x80:
                steps.append(closed - before)
                before = closed
        self.pieces[word] = steps.tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the steps of new words between spaces."""
        split = {w: [w] if w.isalpha() else PIECES.findall(w) for w in words}
        new = sorted(set().union(*split.values()).difference(self.pieces))
        self.pieces.update((p, NO_STEP * len(p)) for p in new if WHITE_SPACE.match(p))
        new = [p for p in new if p not in self.pieces]
        together = [p for p in new if len(p.encode()) <= TOGETHER_BYTES]
        for i in range(0, len(together), TOGETHER):
            self._solve(together[i : i + TOGETHER])
        for piece in new:
            if piece not in self.pieces:
                self._solve_long(piece)
        self.words.update((w, b"".join(map(self.pieces.__getitem__, parts))) for w, parts in split.items())

    def _split(self, text: str) -> list[tuple[list[str], int]]:
        """The words of the text up to each special token and after the last one,
        with the number of code points before the token."""
        # The one letter whose lower case is two code points, and the one whose
        # lower case depends on its place in the word.
        text = text.replace("İ", "i̇").replace("Σ", "σ")
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        parts, start = [], 0
        for match in self.special.finditer(text):
            # Until its last character is there, a special token is ordinary text.
            parts.append((text[start : match.end() - 1].lower().split(" "), match.start() - start))
            start = match.end()
        return [*parts, (text[start:].lower().split(" "), 0)]

    def _plain(self, words: list[str]) -> np.ndarray:
        found = NO_STEP.join(map(self.words.__getitem__, words))
        return np.cumsum(np.frombuffer(found, np.int32), dtype=np.int32)

    def _counts(self, parts: list[tuple[list[str], int]]) -> np.ndarray:
        counts, before = [], 0
        for words, inner in parts[:-1]:
            plain = self._plain(words)
            whole = (int(plain[inner - 1]) if inner else 0) + 1
            counts += [before + plain, np.array([before + whole], np.int32)]
            before += whole
        return np.concatenate([*counts, before + self._plain(parts[-1][0])])

    def count_all(self, texts: list[str]) -> list[np.ndarray]:
        """Tokens of every prefix of each text, from one code point on."""
        if len(self.words) >= WORD_MEMORY:
            self.words.clear()
        if len(self.pieces) >= WORD_MEMORY:
            self.pieces = dict(self.contractions)
        split = [self._split(t) for t in texts]
        self._learn(set().union(*(words for parts in split for words, _ in parts)).difference(self.words))
        return [self._counts(parts) for parts in split]

    def __call__(self, text: str) -> np.ndarray:
        return self.count_all([text])[0]


_counters: dict[str, PrefixCounter] = {}


def prefix_token_counts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``prefix_tokens``.

    Prefixes are those of the text in canonical composition (NFC).  A null
    text counts as empty and has no prefixes; repeated rows stay repeated;
    other columns are not read.  ``vocabulary_file`` is read once, on the
    driver, and travels with the job.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = vocabulary_file
        counter = _counters.get(key) or _counters.setdefault(key, PrefixCounter(vocabulary.value))
        for batch, texts in text_batches(batches, "text"):
            counts = counter.count_all(texts)
            offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counts)))
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, lists], ["id", "n_bytes", "prefix_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, prefix_tokens array<int>").withColumnRenamed("id", id_col)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("bigint")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Code points of the longest prefix that has at most ``budget`` tokens."""
    length = F.size(prefix_tokens)
    within = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    place = F.array_position(within, True)
    return F.when(total_tokens(prefix_tokens) <= budget, length).when(place > 0, length - place + 1).otherwise(0).cast("bigint")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Size and token count of every document, whether it exceeds the context
    limit, and how many of its code points fit into it.

    ``tokenizers`` is the folder of vocabulary files (TOKENIZER_DIR if absent).
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = prefix_token_counts(corpus_table(spark, folder, "documents"), file)
    tokens = total_tokens(F.col("prefix_tokens"))
    return counts.select(
        "doc_id",
        "n_bytes",
        tokens.alias("n_tokens"),
        (tokens > CONTEXT_LIMIT).alias("over_limit"),
        longest_prefix(F.col("prefix_tokens"), CONTEXT_LIMIT).alias("n_chars_within_limit"),
    )

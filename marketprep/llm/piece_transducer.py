"""Encoding and decoding with a piece model, as a weighted transducer.

The model file is compiled into three machines that are composed with each
text: the normaliser (a leading space, spaces written as ``▁``), the pieces,
and a byte fallback that spells characters which no piece covers.  Arcs carry
tropical weights, so the encoding is the path of least total weight.  In a
byte-pair model a piece may follow another one only where merging would leave
both apart; that constraint is part of the composition and makes the least
path equal to the model's own encoding.
"""

import os
import re
import sys
from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from marketprep.llm.corpus import corpus_table, text_batches
from marketprep.llm.merges import PairMerges, RecentPairs

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
#: Weight of a byte arc; any path without one is shorter.
BYTE_WEIGHT = 1_000_000
#: Segments whose encoding is remembered per Python worker.
SEGMENT_MEMORY = 500_000
#: New segments that are solved together, and how long they are at most.
TOGETHER = 50_000
TOGETHER_LENGTH = 32


class PieceTransducer:
    """The compiled machines of one model file (byte-pair type, identity
    normaliser, byte fallback), given as the file's content."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("needs a byte-pair model with byte fallback and the identity normaliser")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        ranks = {piece: -spec.pieces[i].score for piece, i in self.ids.items()}
        self.merges = PairMerges(lambda a, b: ranks.get(a + b, inf), tied=SPACE)
        self.longest = max(map(len, self.ids))
        #: What pieces end with: an arc that reads backwards stops beyond these.
        self.endings = {piece[i:] for piece in self.ids for i in range(len(piece))}
        # Pieces hold spaces only at their start, and no path joins a character
        # that no piece covers to its neighbours, so the text between them is
        # encoded on its own; a model with other pieces is read as one segment.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        covered = re.escape("".join(sorted(set("".join(self.ids)) - {SPACE})))
        self.segments = re.compile("(?s).+" if inner else f"{SPACE}*[{covered}]+|{SPACE}+|[^{covered}]")
        self.output = [p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for byte, i in self.bytes.items():
            self.output[i] = bytes([byte])
        self.known: dict[str, bytes] = {}
        #: Text and length of each piece; the last one is the start of a text.
        self.names = [p.piece for p in spec.pieces] + [""]
        self.sizes = np.array([len(name) for name in self.names])
        self.spelled = set("".join(self.ids)).issuperset
        self._compile_endings()

    def _compile_endings(self) -> None:
        """The piece machine as arrays.  It reads backwards: its states are the
        endings of pieces, and an arc puts one more symbol in front."""
        states = {ending: i for i, ending in enumerate(sorted(self.endings | {""}))}
        symbols = sorted(set("".join(self.ids)))
        self.symbol = np.zeros(sys.maxunicode + 1, np.int32)
        self.symbol[[ord(c) for c in symbols]] = np.arange(1, len(symbols) + 1)
        self.width, self.root = len(symbols) + 1, states[""]
        arcs = np.array([(states[e[1:]] * self.width + self.symbol[ord(e[0])], i) for e, i in states.items() if e])
        self.arcs, self.targets = arcs[np.argsort(arcs[:, 0])].T.copy()
        self.accepts = np.array([self.ids.get(ending, -1) for ending in states])
        self.pairs = RecentPairs(self.merges, self.names)

    def _shortest_paths(self, texts: list[str]) -> None:
        """Remember the least paths of sorted segments that pieces can spell.

        All segments advance together, one symbol at a time.  Neighbours share
        beginnings; each beginning is solved once, in the row that has it first.
        """
        count, size = len(texts), max(map(len, texts))
        lengths = np.array([len(t) for t in texts])
        padded = "".join([t.ljust(size, "\0") for t in texts]).encode("utf-32-le")
        symbols = self.symbol[np.frombuffer(padded, np.uint32).reshape(count, size)]
        new = np.ones((count, size), bool)
        new[1:] = np.logical_or.accumulate(symbols[1:] != symbols[:-1], axis=1)
        owner = np.maximum.accumulate(np.where(new, np.arange(count)[:, None], 0), axis=0)
        new &= np.arange(size) < lengths[:, None]
        last = np.full((count, size + 1), len(self.names) - 1)
        weight = np.zeros((count, size + 1), np.int32)
        for end in range(1, size + 1):
            rows = np.flatnonzero(new[:, end - 1])
            best, chosen = np.full(len(rows), size + 1, np.int32), np.zeros(len(rows), np.int64)
            active, state = np.arange(len(rows)), np.full(len(rows), self.root)
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                key = state * self.width + symbols[rows[active], start]
                arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
                goes = self.arcs[arc] == key
                active, state = active[goes], self.targets[arc[goes]]
                if not len(active):
                    break
                piece = self.accepts[state]
                ends, piece = active[piece >= 0], piece[piece >= 0]
                before = owner[rows[ends], start - 1] if start else rows[ends]
                total = weight[before, start] + 1
                least = (total < best[ends]) & self.pairs.fit(last[before, start], piece)
                best[ends[least]], chosen[ends[least]] = total[least], piece[least]
            last[rows, end], weight[rows, end] = chosen, best

        path, column = np.full((count, size), -1, np.int32), size
        rows, end = np.arange(count), lengths
        while len(rows):
            column -= 1
            piece = last[owner[rows, end - 1], end]
            path[rows, column] = piece
            end = end - self.sizes[piece]
            rows, end = rows[end > 0], end[end > 0]
        found = path[path >= 0].tobytes()
        stops = (np.cumsum((path >= 0).sum(axis=1)) * path.itemsize).tolist()
        self.known.update(zip(texts, map(found.__getitem__, map(slice, [0, *stops], stops)), strict=False))

    def shortest_path(self, text: str) -> list[int]:
        """Piece ids on the least path over one segment of any length, with
        bytes for the characters that no piece covers."""
        ids, endings, fits = self.ids, self.endings, self.merges.fits
        last, weight = [""], [0]
        for end in range(1, len(text) + 1):
            best, piece = inf, ""
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                part = text[start:end]
                if part in ids:
                    if weight[start] + 1 < best and fits(last[start], part):
                        best, piece = weight[start] + 1, part
                elif start == end - 1:
                    best, piece = weight[start] + BYTE_WEIGHT * len(part.encode()), part
                if part not in endings:
                    break
            last.append(piece)
            weight.append(best)
        path, end = [], len(text)
        while end:
            piece = last[end]
            found = ids.get(piece)
            path += [found] if found is not None else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return path[::-1]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        if len(self.known) >= SEGMENT_MEMORY:
            self.known.clear()
        split = [self.segments.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = sorted(set().union(*split).difference(self.known))
        together = [s for s in new if len(s) <= TOGETHER_LENGTH and self.spelled(s)]
        for i in range(0, len(together), TOGETHER):
            self._shortest_paths(together[i : i + TOGETHER])
        for segment in new:
            if segment not in self.known:
                self.known[segment] = array("i", self.shortest_path(segment)).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_transducers: dict[str, PieceTransducer] = {}


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``piece_ids``, and ``restored``, whether
    decoding them gives the text back.

    Null counts as empty and has no pieces; repeated rows stay repeated; other
    columns are not read.  The one text that cannot be restored holds ``▁``
    itself, which models of this kind read as a space.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducers.get(model_file) or _transducers.setdefault(model_file, PieceTransducer(model.value))
        for batch, texts in text_batches(batches, "text"):
            pieces = machine.encode_all(texts)
            same = [machine.decode(p) == t for p, t in zip(pieces, texts, strict=True)]
            offsets = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(same)], ["id", "piece_ids", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>, restored boolean").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its piece ids added as ``text_col``
    (replacing a column of that name); null ids give an empty text."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        machine = _transducers.get(model_file) or _transducers.setdefault(model_file, PieceTransducer(model.value))
        return ids.map(lambda x: "" if x is None else machine.decode(np.asarray(x)))

    return encoded.withColumn(text_col, text_of(ids_col))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and whether they restore it.

    ``tokenizers`` is the folder of model files (TOKENIZER_DIR if absent).
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(corpus_table(spark, folder, "documents"), file)
    return encoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids", "restored")

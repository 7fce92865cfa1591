"""Token counts and pieces equal the tokenizer libraries' own."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from marketprep.llm.piece_transducer import PieceTransducer, decode_pieces, encode_pieces
from marketprep.llm.token_counts import PrefixCounter, longest_prefix, prefix_token_counts

PARTS = ["'", "s", "RE", "ll", " ", "   ", "\n", "!", "<|endoftext|>", "<|", "é", "ß", "Σ", "word", "12", "中", "😀", "-", "Hello", "a" * 40]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 10))) for _ in range(n)]


def test_every_prefix_has_the_librarys_count():
    library = tokenizers.Tokenizer.from_file(file("word_bpe_49k.json"))
    with open(file("word_bpe_49k.json"), encoding="utf-8") as vocabulary:
        counter = PrefixCounter(vocabulary.read())
    for text in texts(1, 400):
        expected = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]
        assert counter(text).tolist() == expected, text


def test_words_counted_together_have_the_librarys_counts():
    library = tokenizers.Tokenizer.from_file(file("word_bpe_49k.json"))
    with open(file("word_bpe_49k.json"), encoding="utf-8") as vocabulary:
        counter = PrefixCounter(vocabulary.read())
    rng = random.Random(3)
    # Made up: words of random letters, and control characters that are no white space.
    words = ["".join(rng.choices("aeinrstéß中\0\x1c'!7", k=rng.randint(1, 14))) for _ in range(5000)]
    texts = ["\x1c", "a\x1c b", "a a\0 a\0\0", *(" ".join(words[i : i + 5]) for i in range(0, 5000, 5))]
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [int(counts[-1]) for counts in counter.count_all(texts)] == expected


def test_pieces_equal_the_librarys_and_decode_to_the_text():
    library = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    with open(file("piece_bpe_32k.model"), "rb") as model:
        machine = PieceTransducer(model.read())
    for text in texts(2, 3000) + ["x" * 5000, "\0\t"]:
        assert machine.encode(text).tolist() == library.encode(text), text
        assert machine.decode(machine.encode(text)) == text


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "x")]])
def test_tables_with_nulls_repeats_and_no_rows(table, rows):
    counts = prefix_token_counts(table(rows), file("word_bpe_49k.json"))
    fits = {r[0]: r[1] for r in counts.select("doc_id", longest_prefix(counts.prefix_tokens, 1)).collect()}
    assert counts.count() == len(rows)
    assert not rows or fits == {1: 0, 2: 0, 3: 4, None: 1}
    encoded = encode_pieces(table(rows), file("piece_bpe_32k.model"))
    back = decode_pieces(encoded, file("piece_bpe_32k.model")).collect()
    assert sorted(r.text for r in back) == sorted(t or "" for _, t in rows)

"""Token ids against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from leakwise.llm import queries
from leakwise.llm.tokens import TextEncoder, WordEncoder
from tables import data_folder
from tokenizers import Tokenizer

ALPHABETS = ["ab", "thein", "abcdefghijklmnopqrstuvwxyz", "éàüßÉ日本語", "a!?'", "'s'll", "0a1b"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up(rng, length):
    alphabet = rng.choice(ALPHABETS)
    return "".join(rng.choice(alphabet) for _ in range(length))


def odd_texts() -> list:
    """Texts made up for the test: odd blanks, marks, control strings, unsplit runs."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "It's  İstanbul's é ́x", "a b c \x1cd\x85e", "x<|endoftext|>Y <|startoftext|>"]
    texts += [made_up(rng, n) for n in (15, 16, 17, 64, 500, 3000)] * 2
    texts += ["a" * 1000, "ab" * 700 + "<|endoftext|>" + "b" * 333 + " end", "日" * 400]
    return texts + [" ".join(made_up(rng, rng.randint(1, 40)) for _ in range(50)) for _ in range(30)]


def test_joined_halves_equal_the_whole(path):
    with open(path, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), 16)
    rng = random.Random(2)
    for _ in range(3000):
        for piece in encoder.pieces(made_up(rng, rng.randint(2, 60))):
            if len(piece) > 1:
                cut, ended = rng.randrange(1, len(piece)), rng.random() < 0.5
                parts = encoder.encode_piece(piece[:cut], False), encoder.encode_piece(piece[cut:], ended)
                assert encoder.join(*parts, ended) == encoder.encode_piece(piece, ended)


@pytest.mark.parametrize("longest", [16, 1 << 15])
def test_ids_and_texts_equal_the_library(spark, path, longest):
    library, texts = Tokenizer.from_file(path), odd_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string, piece string")
    encoder = TextEncoder(spark, path, longest)
    encoded = encoder.encode(docs)
    assert encoded.columns == ["doc_id", "text", "piece", "ids"]
    rows = encoded.select("doc_id", "ids", encoder.decode("ids").alias("decoded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)
    both = encoder.encode(docs, decoded="piece").select("doc_id", "ids", "piece").collect()
    assert sorted(map(tuple, both)) == sorted(map(tuple, rows))
    assert encoder.encode(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, path, tmp_path):
    texts = odd_texts()
    folder = data_folder(spark, tmp_path, documents=([*enumerate(texts), (0, "again"), (None, "b")], "doc_id bigint, text string"))
    library = Tokenizer.from_file(path)

    def digests(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded))

    want = [digests(i, t) for i, t in [*enumerate(texts), (0, "again"), (None, "b")]]
    got = queries.encoded_documents(spark, folder, path).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)

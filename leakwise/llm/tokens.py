"""Encoding texts as token ids, and decoding them, with a trained BPE vocabulary.

Where the tokenizer drops white space, each word between blanks has its own
tokens, so frequent words are encoded once.  What a tokenizer's split rules
leave in one piece can still be very long.  Such a piece is halved
again and again, the parts are encoded by different tasks, and neighbours are
joined level by level.  At each join a window of the last and first tokens is
encoded anew and grows until it begins and ends with the tokens that the two
sides have there.  BPE splits a text into given tokens exactly if it does so
with each two neighbours, so the joined tokens are those of the whole piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.llm.worktables import WorkTables

#: Unsplit text beyond this length is encoded in parts.
LONGEST_PIECE = 1 << 15
#: Words whose tokens a worker remembers before it starts afresh, and the
#: longest word in bytes that is worth it.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 64
_BLANK = r" \t\n\r\x0B\f"


class WordEncoder:
    """One worker's tokenizer, with the tokens of the words seen so far."""

    def __init__(self, spec: str, longest: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        from tokenizers import Tokenizer

        self.longest, self.seen = longest, {}
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.normalized or t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("added tokens must match as they are written")
        if self.whole("a \n b") != self.whole("a") + self.whole("b"):
            raise ValueError("the tokenizer must drop white space")
        names = sorted((t.content for t in added), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, names)) or '(?!)'})")
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""

    @cached_property
    def unended(self):
        """The model for text whose word goes on; few workers ever need it."""
        spec = json.loads(self.tokenizer.to_str())
        spec["model"]["end_of_word_suffix"] = None
        return type(self.tokenizer).from_str(json.dumps(spec)).model

    def whole(self, text: str) -> list[int]:
        """The tokens of a text, by the library alone."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pieces(self, word: str) -> Iterator[str | int]:
        """What the split rules make of a text without blanks; special tokens as ids."""
        for i, part in enumerate(self.special.split(word)):
            if i % 2:
                yield self.tokenizer.token_to_id(part)
            elif part:
                rules = self.tokenizer.normalizer
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(rules.normalize_str(part) if rules else part):
                    yield piece

    def long_pieces(self, text: bytes | None) -> list[str]:
        """The distinct unsplit pieces of a text that are encoded in parts."""
        words = [w for w in (text or b"").split() if len(w) > self.longest]
        found = (p for w in words for p in self.pieces(w.decode()))
        return list(dict.fromkeys(p for p in found if isinstance(p, str) and len(p) > self.longest))

    def encode_piece(self, piece: str, ended: bool = True) -> list[int]:
        """The tokens of one piece, or of its beginning if it isn't ``ended``."""
        return [t.id for t in (self.tokenizer.model if ended else self.unended).tokenize(piece)]

    def join(self, left: list[int], right: list[int], ended: bool) -> list[int]:
        """The tokens of two neighbouring parts of one piece taken together."""
        reach = 1
        while True:
            i, j = min(reach, len(left)), min(reach, len(right))
            to_end = ended and j == len(right)
            text = "".join(map(self.tokenizer.id_to_token, left[-i:] + right[:j]))
            window = self.encode_piece(text.removesuffix(self.suffix) if to_end else text, to_end)
            if (i == len(left) or window[0] == left[-i]) and (j == len(right) or window[-1] == right[j - 1]):
                return left[:-i] + window + right[j:]
            reach *= 2

    def encode(self, text: bytes | None, joined: dict[str, list[int]]) -> np.ndarray:
        """The tokens of a text; ``joined`` has those of its long pieces."""
        words, seen = (text or b"").split(), self.seen
        if len(seen) > REMEMBERED_WORDS:
            seen.clear()
        new = [w for w in set(words) if w not in seen]
        if joined:
            long = {w: self._with_joined(w.decode(), joined) for w in new if len(w) > self.longest}
            seen.update((w, np.array(ids, np.int32).tobytes()) for w, ids in long.items())
            self._learn([w for w in new if w not in long])
        else:
            self._learn(new)
        tokens = np.frombuffer(b"".join(map(seen.__getitem__, words)), np.int32)
        for word in new:
            if len(word) > REMEMBERED_BYTES:
                del seen[word]
        return tokens

    def decode(self, rows: pa.Array) -> pa.Array:
        """The text that the library makes of each row's ids."""
        # Ids take much room as Python numbers, so only one row's are held at a time.
        each = (r.values.to_numpy().tolist() if r.is_valid else [] for r in rows)
        return pa.array([self.tokenizer.decode(ids, skip_special_tokens=False) for ids in each], pa.string())

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words in one go and remember the ids of each."""
        text = b" ".join(words).decode()
        found = self.tokenizer.encode(text, add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in text.split(" "))])[:-1]
        # A token never reaches over a blank, so its place tells its word.
        places = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
        cuts = np.searchsorted(places, starts) * 4
        ids = np.array(found.ids, np.int32).tobytes()
        self.seen.update((w, ids[a:b]) for w, a, b in zip(words, cuts.tolist(), [*cuts[1:].tolist(), len(ids)]))

    def _with_joined(self, word: str, joined: dict[str, list[int]]) -> list[int]:
        """The tokens of a text without blanks some of whose pieces are in ``joined``."""
        tokens: list[int] = []
        for piece in self.pieces(word):
            tokens += [piece] if isinstance(piece, int) else joined.get(piece) or self.encode_piece(piece)
        return tokens


@lru_cache(maxsize=2)
def worker_encoder(spec: str, longest: int) -> WordEncoder:
    """The encoder that all tasks of a worker share."""
    return WordEncoder(spec, longest)


def id_lists(rows: list) -> pa.Array:
    """Arrow lists of 32-bit ids."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.int32), *(np.asarray(r, np.int32) for r in rows)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


class TextEncoder:
    """Encodes and decodes text columns with one tokenizer file.

    The file is read here and sent to the tasks.  It must describe a BPE model
    whose split rules drop white space.
    """

    def __init__(self, spark: SparkSession, path: str, longest_piece: int = LONGEST_PIECE) -> None:
        with open(path, encoding="utf-8") as file:
            self._spec = spark.sparkContext.broadcast(file.read())
        self._spark, self._longest = spark, longest_piece

    def _udf(self, work, kind: str):
        """A column function; ``work`` gets the worker's encoder first.

        It counts as non-deterministic, or Spark would encode a text once for
        every expression that uses its ids.
        """
        spec, longest = self._spec, self._longest
        return F.arrow_udf(
            lambda *columns: work(worker_encoder(spec.value, longest), *columns), kind
        ).asNondeterministic()

    def encode(
        self, docs: DataFrame, text: str = "text", result: str = "ids", decoded: str | None = None
    ) -> DataFrame:
        """Add the token ids of each whole text as an int array named ``result``.

        ``decoded`` names a column for the text that the ids stand for; made in
        the same pass, it takes half the memory of a ``decode`` afterwards.
        Rows and other columns stay as they are; columns of the new names are
        replaced.  Null and blank texts have no tokens.  Special tokens written
        in a text are encoded as such.
        """
        added = [result] if decoded is None else [result, decoded]
        docs = docs.drop(*added)
        body = F.col(text).cast("binary")
        # A character takes four bytes at most, so no word beyond the length escapes.
        unsplit = F.coalesce(
            (F.octet_length(text) > self._longest)
            & F.col(text).rlike(f"(?:^|[{_BLANK}])" + f"[^{_BLANK}]{{{self._longest // 4 + 1}}}"),
            F.lit(False),
        )

        def encoded(own: WordEncoder, rows: list[np.ndarray]) -> pa.Array:
            ids = id_lists(rows)
            return ids if decoded is None else pa.StructArray.from_arrays([ids, own.decode(ids)], ["ids", "text"])

        kind = "array<int>" if decoded is None else "struct<ids:array<int>,text:string>"

        def plain(own: WordEncoder, texts: pa.Array) -> pa.Array:
            return encoded(own, [own.encode(t.as_py(), {}) for t in texts])

        def with_joined(own: WordEncoder, texts: pa.Array, pieces: pa.Array, ids: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), pieces.to_pylist(), ids.to_pylist())
            return encoded(own, [own.encode(t, dict(zip(p or [], i or []))) for t, p, i in rows])

        def find(own: WordEncoder, texts: pa.Array) -> pa.Array:
            return pa.array([own.long_pieces(t.as_py()) for t in texts], pa.list_(pa.string()))

        def named(done: DataFrame) -> DataFrame:
            if decoded is None:
                return done
            return done.withColumns({decoded: F.col(result)["text"], result: F.col(result)["ids"]})

        work = WorkTables(self._spark, "tokens")
        key = F.md5(body)
        # Few texts hold a long piece; those that do are searched once each.
        pieces = work.write(
            docs.filter(unsplit)
            .select(key.alias("text_key"), F.explode(self._udf(find, "array<string>")(body)).alias("piece"))
            .distinct(),
            "pieces",
        )
        if pieces.isEmpty():
            return named(docs.withColumn(result, self._udf(plain, kind)(body)))
        tokens = self._encode_pieces(pieces.select("piece").distinct())
        by_text = (
            pieces.join(tokens, F.md5("piece") == F.col("piece_key"))
            .groupBy("text_key")
            .agg(F.collect_list(F.struct("piece", "ids")).alias("joined"))
        )
        encode = self._udf(with_joined, kind)(F.col(f"d.{text}").cast("binary"), F.col("j.joined.piece"), F.col("j.joined.ids"))
        same_text = F.md5(F.col(f"d.{text}").cast("binary")) == F.col("j.text_key")
        hard = docs.filter(unsplit).alias("d").join(by_text.alias("j"), same_text, "left")
        easy = docs.filter(~unsplit).withColumn(result, self._udf(plain, kind)(body))
        return named(easy.unionByName(hard.select("d.*", encode.alias(result))))

    def _encode_pieces(self, pieces: DataFrame) -> DataFrame:
        """(piece_key, ids) of long pieces, encoded in parts."""
        longest = self._longest

        def halve(own: WordEncoder, whole: pa.Array) -> pa.Array:
            rows = []
            for piece in whole.to_pylist():
                depth = max(0, (len(piece) - 1) // longest).bit_length()
                cuts = [len(piece) * i >> depth for i in range((1 << depth) + 1)]
                rows.append([piece[a:b] for a, b in zip(cuts, cuts[1:])])
            return pa.array(rows, pa.list_(pa.string()))

        def encode(own: WordEncoder, parts: pa.Array, ended: pa.Array) -> pa.Array:
            return id_lists([own.encode_piece(p, e) for p, e in zip(parts.to_pylist(), ended.to_pylist())])

        def join(own: WordEncoder, left: pa.Array, right: pa.Array, ended: pa.Array) -> pa.Array:
            rows = zip(left.to_pylist(), right.to_pylist(), ended.to_pylist())
            return id_lists([own.join(a, b, e) if b else a for a, b, e in rows])

        parts = pieces.select(F.md5("piece").alias("piece_key"), self._udf(halve, "array<string>")("piece").alias("parts"))
        parts = parts.select("piece_key", F.size("parts").alias("n"), F.posexplode("parts").alias("no", "part"))
        ended = F.col("no") == F.col("n") - 1
        level = (
            parts.repartition("piece_key", "no")
            .withColumn("ended", ended)
            .select("piece_key", "no", "ended", self._udf(encode, "array<int>")("part", "ended").alias("ids"))
        )
        most = pieces.agg(F.max(F.char_length("piece"))).first()[0]
        for _ in range(max(0, (most - 1) // longest).bit_length()):
            pairs = level.groupBy("piece_key", F.floor(F.col("no") / 2).alias("no")).agg(
                F.max("ended").alias("ended"),
                F.max(F.when(F.col("no") % 2 == 0, F.col("ids"))).alias("left"),
                F.max(F.when(F.col("no") % 2 == 1, F.col("ids"))).alias("right"),
            )
            joined = self._udf(join, "array<int>")("left", "right", "ended")
            level = pairs.select("piece_key", "no", "ended", joined.alias("ids"))
        return level.select("piece_key", "ids")

    def decode(self, ids: str | Column) -> Column:
        """The text that the library makes of an array of ids, special tokens included."""

        return self._udf(WordEncoder.decode, "string")(ids)

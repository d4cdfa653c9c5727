"""Chat turns with typed content parts as training text with a loss mask.

A visitor walks over the parts of each turn: text is escaped, every image,
audio clip or document becomes an ordered placeholder, and its reference and
expanded token count are recorded.  Control strings inside the texts are
escaped so that the original can be read back from the output exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_BODY, TURN_END = "<|turn|>", "<|says|>", "<|end|>"
#: Control strings that no text may contain unescaped: those of this template
#: and of other common ones.
CONTROLS = (
    TURN_START, TURN_BODY, TURN_END, "<|image|>", "<|audio|>", "<|document|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    "<|im_start|>", "<|im_end|>", "<|endoftext|>",
)
ESCAPE = "\\"

#: Tokens that an attachment takes in the model's input.
IMAGE_TILE_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800

PART_SCHEMA = (
    "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)
TURN_SCHEMA = (
    "struct<formatted:string,loss_start:int,loss_end:int,"
    "attachments:array<struct<place:int,kind:string,ref:string,tokens:bigint>>>"
)


def _marked(control: str) -> str:
    """First character of a control string, if the rest follows, with any
    number of escapes in between."""
    rest = (re.escape(ESCAPE) + "*").join(["", *(re.escape(c) for c in control[1:])])
    return f"{re.escape(control[0])}(?={rest})"


_ESCAPABLE = re.compile("|".join(map(_marked, CONTROLS)))
_ESCAPED = re.compile("(" + "|".join(map(_marked, CONTROLS)) + ")" + re.escape(ESCAPE))


def escape(text: str) -> str:
    """Put an escape after the first character of each control string."""
    return _ESCAPABLE.sub(lambda m: m[0] + ESCAPE, text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[1], text)


class PartVisitor:
    """Flattens the parts of one turn and records its attachments."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.attachments: list[dict] = []
        self._text: list[str] = []

    def visit(self, part: dict | None) -> None:
        """Dispatch on the part's kind; an unknown or null kind counts as text."""
        if part:
            getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self._text.append(part["text"] or "")

    def close_text(self) -> None:
        """Escape the neighbouring texts together: a control string may begin in
        one part and end in the next."""
        self.pieces.append(escape("".join(self._text)))
        self._text.clear()

    def visit_image(self, part: dict) -> None:
        tiles = [math.ceil((part[side] or 0) / IMAGE_TILE_PIXELS) for side in ("width", "height")]
        self._attach(part, max(1, tiles[0] * tiles[1]))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, part["pages"] or 0) * DOCUMENT_TOKENS_PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        self.close_text()
        self.pieces.append(f"<|{part['kind']}|>")
        self.attachments.append(
            {"place": len(self.attachments), "kind": part["kind"], "ref": part["ref"], "tokens": tokens}
        )


def format_turn(role: str | None, parts: list[dict | None] | None) -> dict:
    """One turn as marked text; the loss covers the parts of an assistant."""
    visitor = PartVisitor()
    for part in parts or []:
        visitor.visit(part)
    visitor.close_text()
    head = TURN_START + escape(role or "") + TURN_BODY
    body = "".join(visitor.pieces)
    end = len(head) + (len(body) if role == "assistant" else 0)
    return {
        "formatted": head + body + TURN_END,
        "loss_start": len(head),
        "loss_end": end,
        "attachments": visitor.attachments,
    }


_PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")


def read_parts(formatted: str) -> list[tuple[str, str]]:
    """Parts of a formatted turn in order, as (kind, text); neighbouring texts
    are one part, and an attachment's text is empty."""
    body = formatted[len(TURN_START) : -len(TURN_END)].split(TURN_BODY, 1)[1]
    # Split finds texts and placeholder kinds in turn.
    found = enumerate(_PLACEHOLDER.split(body))
    return [(x, "") if i % 2 else ("text", unescape(x)) for i, x in found if i % 2 or x]


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, placeholders left in place."""
    head, body = formatted[len(TURN_START) : -len(TURN_END)].split(TURN_BODY, 1)
    return unescape(head), unescape(body)


def format_turns(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """Format every turn; a conversation's text is its turns' text in order.

    ``parts`` is an array of ``PART_SCHEMA``.  Returns one row per input row:
    ``conversation``, ``turn``, ``role``, ``formatted``, ``loss_start`` and
    ``loss_end`` (code points of this turn under the loss mask) and
    ``attachments``.  Null roles and texts count as empty.  Turns are rows,
    so a conversation of any length is formatted by many tasks.
    """

    def build(roles: pa.Array, contents: pa.Array) -> pa.Array:
        rows = [format_turn(r, p) for r, p in zip(roles.to_pylist(), contents.to_pylist())]
        kind = pa.struct(
            [("place", pa.int32()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]
        )
        return pa.array(
            rows,
            pa.struct(
                [("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("attachments", pa.list_(kind))]
            ),
        )

    done = F.arrow_udf(build, TURN_SCHEMA)(F.col(role), F.col(parts))
    return turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), done.alias("t")
    ).select("conversation", "turn", "role", "t.*")


class _Digest:
    """Running figures of one conversation."""

    def __init__(self, conversation) -> None:
        self.conversation = conversation
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        role, text = read_turn(formatted)
        self.turns += 1
        self.formatted_chars += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[start:end])
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> dict:
        return {
            "conversation": self.conversation, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars,
        }


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Turns stream by in order (equal turn numbers by role and text, null
    first), so only running hashes are held, whatever a conversation's
    length.  Rows without a conversation form one of their own.
    """
    id_type = formatted.schema["conversation"].dataType.simpleString()
    fields = f"conversation {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None
        for batch in batches:
            kind, done = batch.schema.field("conversation").type, []
            for r in batch.to_pylist():
                if current is None or current.conversation != r["conversation"]:
                    if current:
                        done.append(current.row())
                    current = _Digest(r["conversation"])
                current.add(r["formatted"], r["loss_start"], r["loss_end"])
            if done:
                yield _digest_batch(done, kind)
        if current:
            yield _digest_batch([current.row()], kind)

    return (
        formatted.select("conversation", "turn", "role", "formatted", "loss_start", "loss_end")
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "formatted")
        .mapInArrow(fold, fields)
    )


def _digest_batch(rows: list[dict], id_type: pa.DataType) -> pa.RecordBatch:
    kinds = {"conversation": id_type, "turns_sha256": pa.string(), "loss_sha256": pa.string()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(k, kinds.get(k, pa.int64())) for k in rows[0]]))

"""Conversations as training texts: turns between control strings, attachments as placeholders.

A turn's content is a list of typed parts. A visitor has one method for each
type and turns every part into text: texts are escaped, and an image, recording
or document becomes a placeholder. What it stands for is recorded beside the
text in the same order, with the number of tokens that it takes in the model's
input.

Control strings inside texts are kept apart from real ones by a backslash after
their first character; those that already have some there get one more. So
nothing in a text can open or close a turn, and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm import ragged
from wakeline.llm.frames import on_workers

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# How control strings begin here and in other chat templates, whose vocabularies would read them as such.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<type:string,ref:string,tokens:bigint>"

_OPENS = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
_OPENED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MESSAGE)}(.*?){re.escape(END)}", re.DOTALL)
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _OPENS, r"$0\\")


def unescaped(text: str) -> str:
    return _OPENED.sub("", text)


class PartVisitor:
    """What each type of part becomes: its text in the conversation, and the tokens it expands to.

    An image takes one token for each square of ``patch`` pixels, a recording
    ``per_second`` and a document ``per_page``. Unknown sizes count as the least
    one. Subclasses may change a method or add one for another type.
    """

    types = ("text", "image", "audio", "document")

    def __init__(self, patch: int = 28, per_second: int = 25, per_page: int = 1500):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        squares = [F.ceil(F.greatest(part[side], F.lit(1)) / self.patch) for side in ("width", "height")]
        return F.lit("<|image|>"), squares[0] * squares[1]

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.greatest(F.ceil(part["seconds"] * self.per_second), F.lit(1))

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(part["pages"], F.lit(1)) * self.per_page

    def visit(self, part: Column) -> Column:
        """``content`` and ``attachment`` of a part of any type; one of no known type is read as text."""
        content, tokens = self.text(part)
        for kind in self.types:
            if kind != "text":
                shown, expands = getattr(self, kind)(part)
                content = F.when(part["type"] == kind, shown).otherwise(content)
                tokens = F.when(part["type"] == kind, expands.cast("bigint")).otherwise(tokens)
        attachment = F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("bigint").alias("tokens"))
        return F.struct(content.alias("content"), F.when(tokens.isNotNull(), attachment).alias("attachment"))


def text_parts(text: Column) -> Column:
    """The parts of a turn that has nothing but a text."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART))


def format_chats(turns: DataFrame, visitor: PartVisitor | None = None, learned: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss, attachments``: one training text for each conversation.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, an array of ``PART``. The
    parts of a turn stand on lines of their own. ``loss`` lists the stretches
    ``start, end`` of ``formatted``, in characters, that a model learns to write:
    the contents of the role ``learned``, without any control string around them.
    ``attachments`` belong to the placeholders in order.

    Turns are ordered by ``turn``, those without a number first, and equal
    numbers by role and content; repeated rows are turns of their own. Null roles,
    parts and texts count as empty. A null ``conv_id`` is a conversation too.
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce("role", F.lit(""))
    seen = turns.select("conv_id", "turn", role.alias("role"), F.transform("parts", visitor.visit).alias("seen"))
    seen = seen.select(
        "conv_id",
        "turn",
        "role",
        F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE)).alias("head"),
        F.coalesce(F.array_join(F.col("seen")["content"], "\n"), F.lit("")).alias("body"),
        F.filter(F.col("seen")["attachment"], lambda a: a.isNotNull()).alias("attachments"),
    )
    length = F.char_length("head") + F.char_length("body") + len(END)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    placed = seen.withColumn("at", F.coalesce(F.sum(length).over(before), F.lit(0).cast("bigint")))
    start = F.col("at") + F.char_length("head")
    loss = F.when(F.col("role") == learned, F.struct(start.alias("start"), (start + F.char_length("body")).alias("end")))
    turn = F.struct("at", F.concat("head", "body", F.lit(END)).alias("text"), loss.alias("loss"), "attachments")
    ordered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select(
        "conv_id",
        F.array_join(F.col("turns")["text"], "").alias("formatted"),
        F.filter(F.col("turns")["loss"], lambda span: span.isNotNull()).alias("loss"),
        F.flatten(F.filter(F.col("turns")["attachments"], lambda a: a.isNotNull())).alias("attachments"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, formatted_chars``: what ``format_chats`` wrote, read back from its text and its loss mask.

    ``turns`` lists ``role, text``; ``learned`` has the texts under the mask. Both
    are without escapes; placeholders stay in them.
    """
    on_workers(chats.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.chunks(batches, "formatted"):
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns.append([(unescaped(role), unescaped(said)) for role, said in _TURN.findall(text)])
                learned.append([unescaped(text[span["start"] : span["end"]]) for span in spans])
            length = pc.utf8_length(batch.column("formatted")).cast(pa.int64())
            columns = [batch.column("conv_id"), pa.array(turns, _TURNS), pa.array(learned, pa.list_(pa.string())), length]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "learned", "formatted_chars"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars long"
    return chats.select("conv_id", "formatted", "loss").mapInArrow(read, schema)

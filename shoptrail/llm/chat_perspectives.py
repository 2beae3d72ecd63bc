"""Render dialogues once from the perspective of every participant.

In each rendering one speaker is the assistant, and the loss mask covers what
that speaker says.  All other speakers are users under their own names; system
messages stay system messages.  A dialogue between three people thus gives
three training texts.

Long dialogues come in parts of ``PART_TURNS`` turn numbers, so the work on one
dialogue spreads over many tasks.  Every part is rendered for every participant
of the whole dialogue.  It starts with the system messages of the parts before
it; without these, the parts join to the full text.  A part of more than
``PIECE_MESSAGES`` messages comes in pieces: one per turn number, and several
for a turn number that alone has more.

Everything is built from DataFrame functions.

Defined results: equal rows count once.  Messages with the same turn number are
ordered by speaker and text within their piece, messages without one come first
in a part of their own.  A NULL text is an empty message.  A message without a
role is a user called ``unknown``, whose perspective is not taken.  A row without
a conv_id belongs to no other row and is a dialogue of its own.  A dialogue
without participants is rendered once, with no assistant.  An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.sources.tables import table_path

PART_TURNS = 64
PIECE_MESSAGES = 256
SYSTEM = "system"
UNNAMED = "unknown"
START, END = "<|start|>", "<|end|>"


def _header(message: Column) -> Column:
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), message["name"])).otherwise("")
    return F.concat(F.lit(START), message["role"], name, F.lit("\n"))


def _body(message: Column) -> Column:
    """The content, in which no marker can begin, and the end marker."""
    return F.concat(F.replace(message["content"], F.lit("<|"), F.lit("< |")), F.lit(END))


def _message(said: Column, assistant: Column) -> Column:
    """A turn as seen with ``assistant`` as the assistant."""
    speaker = F.coalesce(said["role"], F.lit(UNNAMED))
    role = F.when(said["role"] == assistant, "assistant").when(said["role"] == SYSTEM, SYSTEM).otherwise("user")
    return F.struct(role.alias("role"), F.when(role == "user", speaker).alias("name"),
                    F.coalesce(said["text"], F.lit("")).alias("content"))


def _mask(messages: Column) -> Column:
    """(start, end) characters of the assistant's contents, end markers included."""

    def step(done: Column, message: Column) -> Column:
        start = done["at"] + F.length(_header(message))
        end = start + F.length(_body(message))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(message["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(messages, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])


def _lines(messages: Column) -> Column:
    return F.array_join(F.transform(messages, lambda m: F.concat(_header(m), _body(m), F.lit("\n"))), "")


def _placed(turns: DataFrame, part_turns: int, piece_messages: int) -> DataFrame:
    """Every message with its dialogue and its place there, a part and a piece of it."""
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1))
    said = F.struct("turn", "role", "text")
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64(said))
    # Steps count the turn numbers of a part from 1; 0 is for messages without one.
    step = F.coalesce(F.col("turn") - part * part_turns + 1, F.lit(0)).cast("long")
    placed = turns.select("conv_id", alone.alias("alone"), part.alias("part"), step.alias("step"), said.alias("said"))
    steps = placed.where("conv_id is not null").groupBy("conv_id", "part", "step").agg(F.count(F.lit(1)).alias("n"))
    crowded = (
        steps.withColumn("all", F.sum("n").over(Window.partitionBy("conv_id", "part"))).where(F.col("all") > piece_messages)
        .select("conv_id", "part", "step", F.ceil(F.col("n") / piece_messages).alias("pieces"))
    )
    piece = F.shiftleft("step", 32) + F.pmod(F.xxhash64("said"), "pieces")
    return placed.join(crowded, ["conv_id", "part", "step"], "left").select(
        F.struct("conv_id", "alone").alias("dialogue"),
        F.struct("part", F.coalesce(piece, F.lit(0)).alias("piece")).alias("place"), "said")


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS, piece_messages: int = PIECE_MESSAGES) -> DataFrame:
    """One row per piece of a dialogue and participant of the dialogue.

    Pieces follow each other by ``part`` and ``piece``, whose numbers have gaps.
    ``assistant`` is the participant, ``messages`` the turns with their roles
    and names, ``rendered`` the training text and ``mask`` the character spans
    of it that the loss covers.  The piece's own text begins at character
    ``own_start``, behind the repeated system messages.  ``turns`` has
    ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    """
    placed = _placed(turns, part_turns, piece_messages)
    role = F.col("said.role")
    whole = placed.groupBy("dialogue").agg(
        F.collect_set(F.when(role != SYSTEM, role)).alias("speakers"),
        F.sort_array(F.collect_set(F.when(role == SYSTEM, F.struct("place", "said")))).alias("rules"))
    parts = placed.groupBy("dialogue", "place").agg(F.sort_array(F.collect_set("said")).alias("said"))
    seen = parts.join(whole, "dialogue").withColumn("assistant", F.explode_outer("speakers"))
    earlier = F.transform(F.filter("rules", lambda r: r["place"] < F.col("place")), lambda r: r["said"])
    seen = seen.withColumn("earlier", F.transform(earlier, lambda s: _message(s, F.col("assistant"))))
    own = F.transform("said", lambda s: _message(s, F.col("assistant")))
    seen = seen.withColumn("messages", F.concat("earlier", own))
    return seen.select("dialogue.conv_id", "place.part", "place.piece", "assistant", "messages",
                       _lines(F.col("messages")).alias("rendered"), _mask(F.col("messages")).alias("mask"),
                       F.length(_lines(F.col("earlier"))).alias("own_start"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(spark.read.parquet(table_path(tables_dir, "conversations")))

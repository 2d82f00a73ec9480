"""Chat formatting by rotating the perspective over a dialogue's participants.

For every participant the dialogue is rendered once with that speaker as the
assistant and everyone else as a named user. ``trained`` marks what the model
should learn to write: the assistant's turns with their closing mark.

Turns are grouped into pieces of ``PIECE_TURNS`` turn numbers, so a dialogue of
any length is rendered whole, as consecutive pieces, and none grows without
bound. Turns with equal numbers are ordered by speaker and text, and a turn that
is repeated exactly counts once. A null text is an empty turn. A turn without a
speaker is shown as ``unknown`` and gets no perspective of its own; a participant of
that name does. Instructions, the turns of role ``system``, keep that role from every
perspective and are never trained. A dialogue without any participant is rendered once,
with a null perspective and nothing to train on. A turn without a dialogue or a
number cannot be placed and is a dialogue by itself.

Marks of the template inside a text or name get a backslash, so that nobody can write
a turn of someone else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.storage import stage
from stowage.session import read_table

PIECE_TURNS = 64

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def _header(turn: Column, perspective: Column) -> Column:
    name = F.translate(_escaped(F.coalesce(turn["speaker"], F.lit("unknown"))), "\r\n", "  ")
    return (
        F.when(turn["speaker"] == SYSTEM, f"{OPEN}system\n")
        .when(turn["speaker"] == perspective, f"{OPEN}assistant\n")
        .otherwise(F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n")))
    )


def rotate(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row per dialogue, participant and piece, from ``conv_id, turn, role, text``.

    ``trained`` holds ``start`` and ``length`` of spans in ``text``, in characters.
    """
    alone = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.xxhash64("turn", "role", "text"))
    turns = turns.select(
        "conv_id",
        alone.alias("alone"),
        F.floor(F.col("turn") / piece_turns).alias("piece"),
        "turn",
        F.col("role").alias("speaker"),
        _escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    pieces = turns.groupBy("conv_id", "alone", "piece").agg(
        F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns")
    )
    # Written out, so that a dialogue with very many pieces can be split in the join.
    speakers = stage(
        turns.select(
            F.col("conv_id").alias("conv"), F.col("alone").alias("by_itself"), F.col("speaker").alias("perspective")
        )
        .where(F.col("perspective") != SYSTEM)
        .distinct(),
        "dialogue-speakers",
    )
    pieces = stage(pieces, "dialogue-pieces")
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("alone").eqNullSafe(F.col("by_itself"))
    perspective = F.col("perspective")
    rendered = F.transform(
        "turns",
        lambda t: F.struct(
            _header(t, perspective).alias("header"),
            F.concat(t["text"], F.lit(CLOSE)).alias("body"),
            F.coalesce(t["speaker"] == perspective, F.lit(False)).alias("trained"),
        ),
    )

    def extend(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(turn["header"])
        span = F.struct(start.alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct(
            (start + F.length(turn["body"])).alias("end"),
            F.when(turn["trained"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )
    return (
        pieces.join(speakers, same, "left")
        .withColumn("rendered", rendered)
        .select(
            "conv_id",
            "perspective",
            "piece",
            F.size("turns").alias("turns"),
            F.array_join(F.transform("rendered", lambda t: F.concat(t["header"], t["body"])), "").alias("text"),
            F.aggregate("rendered", nothing, extend, lambda s: s["spans"]).alias("trained"),
        )
    )


def rotate_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate(read_table(spark, tables_dir, "conversations"))

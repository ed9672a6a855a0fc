"""Conversations as training samples, from the perspective of every participant.

For each participant the dialogue is rendered with that speaker as the assistant and all
others as named users. The loss mask covers what the assistant says. System messages are
instructions, not a participant. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _harmless(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", system: str = "system",
                        part_turns: int = 512) -> DataFrame:
    """One row per conversation, participant and part: the conversation's id, ``assistant`` (the
    participant), ``part``, ``piece``, ``n_turns``, ``text`` and ``mask``, the spans of ``text`` (start and
    end in code points, end exclusive) that the assistant is to learn.

    Messages have the form ``<|im_start|>role name=speaker`` (the name for users only), a line
    break, the text, ``<|im_end|>`` and a line break; the mask covers the assistant's text and
    its end mark. Part n holds the turns numbered from n * ``part_turns`` on, so a very long
    conversation is spread over many rows; turns without a number form part -1. Should a part
    hold more than ``part_turns`` turns, because some share a number, it is cut between numbers
    into consecutive pieces; else ``piece`` is 0. Only the turns of a single number (or of none)
    that exceed ``part_turns`` by themselves are dealt over pieces by their hash.

    A participant gets only the parts and pieces in which they speak. Marks that texts or names
    contain themselves are broken by a blank, so they neither open nor close a message.

    A part or piece that does not open with a system message begins with the latest one before
    it, so that every sample has its instructions; where the turns of one number are dealt over
    pieces, a system message among them holds for all of these. ``n_turns`` leaves it out.

    Turns are ordered by number, then speaker and text. Exact repeats of a turn are rendered
    once. A NULL text is empty, a NULL speaker is called ``unknown``, and turns without a
    conversation are left out. Conversations of system messages alone have no participant, hence no row.
    """
    rows = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("id"),
        F.coalesce(F.floor(F.col(turn_col) / part_turns), F.lit(-1)).cast("long").alias("part"),
        F.col(turn_col).alias("turn"), F.coalesce(speaker_col, F.lit("unknown")).alias("speaker"),
        _harmless(F.coalesce(text_col, F.lit(""))).alias("said")).distinct()
    crowded = (rows.groupBy("id", "part", "turn").agg(F.count("*").alias("n")).groupBy("id", "part")
               .agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("turn", "n"))).alias("numbers"))
               .where(F.col("n") > part_turns))

    def cut(state, number):
        full = (state["held"] > 0) & (state["held"] + number["n"] > part_turns)
        first = state["piece"] + full.cast("long")
        pieces = F.ceil(number["n"] / part_turns).cast("long")
        return F.struct((first + pieces - 1).alias("piece"),
                        (F.when(full, F.lit(0)).otherwise(state["held"]) + number["n"]).cast("long").alias("held"),
                        F.concat(state["cuts"], F.array(F.struct(first.alias("first"), pieces.alias("pieces"))))
                        .alias("cuts"))

    uncut = F.struct(F.lit(0).cast("long").alias("piece"), F.lit(0).cast("long").alias("held"),
                     F.expr("CAST(array() AS array<struct<first:bigint,pieces:bigint>>)").alias("cuts"))
    cuts = crowded.select("id", "part", F.inline(F.arrays_zip(
        F.col("numbers.turn").alias("turn"), F.aggregate("numbers", uncut, cut, lambda s: s["cuts"]).alias("cut"))))
    cuts = cuts.select(F.col("id").alias("c_id"), F.col("part").alias("c_part"), F.col("turn").alias("c_turn"), "cut.*")
    dealt = (rows.join(cuts, (F.col("id") == F.col("c_id")) & (F.col("part") == F.col("c_part"))
                       & F.col("turn").eqNullSafe(F.col("c_turn")), "left")
             .withColumn("piece", F.coalesce(
                 F.col("first") + F.pmod(F.xxhash64("turn", "speaker", "said"), "pieces"), F.lit(0))))
    parts = (dealt
             .groupBy("id", "part", "piece")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")))
    # one small row per piece, so that no text but system messages is gathered by conversation
    before = Window.partitionBy("id").orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    told = (dealt.groupBy("id", "part", "piece")
            .agg(F.max(F.when(F.col("speaker") == system, F.struct("turn", "speaker", "said"))).alias("told"),
                 F.max(F.when(F.col("pieces") > 1, F.col("first"))).alias("shared"))
            .withColumn("beside", F.when(F.col("shared").isNotNull(),
                                         F.max("told").over(Window.partitionBy("id", "part", "shared"))))
            .select("id", "part", "piece",
                    F.coalesce("beside", F.last("told", ignorenulls=True).over(before)).alias("instruction")))
    parts = parts.join(told.where(F.col("instruction").isNotNull()), ["id", "part", "piece"], "left")
    opened = (F.when(F.col("instruction").isNull() | (F.col("turns")[0]["speaker"] == system)
                     | F.array_contains("turns", F.col("instruction")), F.col("turns"))
              .otherwise(F.concat(F.array("instruction"), "turns")))
    own = F.col("assistant")

    def message(t):
        head = (F.when(t["speaker"] == system, F.lit("system")).when(t["speaker"] == own, F.lit("assistant"))
                .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_harmless(t["speaker"]), r"\s+", "_"))))
        return F.struct(F.concat(F.lit("<|im_start|>"), head, F.lit("\n")).alias("head"),
                        F.concat(t["said"], F.lit("<|im_end|>")).alias("body"),
                        (t["speaker"] == own).alias("learn"))

    def add(state, m):
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"),
                        F.when(m["learn"], F.concat(state["mask"], F.array(span))).otherwise(state["mask"])
                        .alias("mask"))

    start = F.struct(F.lit(0).alias("at"),
                     F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("mask"))
    speakers = F.array_distinct(F.filter(F.col("turns.speaker"), lambda s: s != system))
    rendered = parts.select("*", opened.alias("opened"), F.explode(speakers).alias("assistant")).withColumn(
        "messages", F.transform("opened", message))
    return rendered.select(
        F.col("id").alias(conversation_col), "assistant", "part", "piece", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))),
                     "").alias("text"),
        F.aggregate("messages", start, add, lambda s: s["mask"]).alias("mask"))

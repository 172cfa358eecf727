"""Render every dialogue once per participant, with that participant as the assistant to be trained.

The other participants appear as named users. The loss mask covers what the participant says and nothing else.
All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
ASSISTANT = "assistant"
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>"


def _user(name):
    return F.concat(F.lit("user name="), name)


def perspectives(turns: DataFrame) -> DataFrame:
    """One row per dialogue and participant: conv_id, speaker, n_turns, text, mask.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Participants are the roles of a
    dialogue other than "system"; a null role is a participant named "unknown". ``mask`` lists the (start, end)
    of the trained stretches of ``text``, in characters, end exclusive: each turn of the speaker with its end mark.

    Turn numbers only give the order and may have gaps. Turns that share a number are ordered by role and text, and
    a row that repeats another's number, role and text is the same turn. Turns without a number come first and are
    all kept, also if they say the same. Null texts are empty. Dialogues with only system turns give no rows.
    """
    said = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(UNNAMED)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turn = F.struct("turn", "role", "text")
    repeated = F.col("turn").isNotNull() & F.coalesce(F.lag(turn).over(in_order) == turn, F.lit(False))
    said = said.withColumn("repeated", repeated).where("not repeated")

    # Where each turn begins if all participants are users. For a speaker, each of its own earlier turns moves that
    # by the same number of characters, as only their headers differ.
    header = F.when(F.col("role") == SYSTEM, F.lit(SYSTEM)).otherwise(_user(F.col("role")))
    length = F.length(header) + F.length("text") + len(START + "\n" + END + "\n")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    dialogues = (
        said.withColumn("at", F.coalesce(F.sum(length).over(before), F.lit(0)))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns"))
    )
    roles = F.array_distinct(F.transform("turns", lambda t: t["role"]))
    seen = dialogues.withColumn("speaker", F.explode(F.array_remove(roles, SYSTEM)))
    speaker = F.col("speaker")

    def rendered(t):
        name = F.when(t["role"] == speaker, F.lit(ASSISTANT)).when(t["role"] == SYSTEM, F.lit(SYSTEM)).otherwise(_user(t["role"]))
        return F.concat(F.lit(START), name, F.lit("\n"), t["text"], F.lit(END + "\n"))

    def trained(t, nth):
        start = t["at"] + nth * (len(ASSISTANT) - F.length(_user(speaker))) + len(START + ASSISTANT + "\n")
        return F.struct(start.cast("int").alias("start"), (start + F.length(t["text"]) + len(END)).cast("int").alias("end"))

    return seen.select(
        "conv_id",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", rendered), "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["role"] == speaker), trained).alias("mask"),
    )

"""Training examples from pairs of conversations of which one is preferred."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

END = "<|end|>\n"
SPANS = "array<struct<start:bigint,end:bigint>>"


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def preference_examples(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One example for each pair: the shared beginning as prompt, and both ways to go on.

    ``turns`` has ``pair_id``, ``preferred`` (boolean), ``turn``, ``role`` and ``text``, one row
    for each turn of either conversation.  The prompt is the longest run of first turns that are
    equal in both and is rendered once.  Returns ``pair_id``, ``prompt``, ``chosen``,
    ``rejected``, and ``chosen_loss`` and ``rejected_loss``: the stretches of the completions
    (code points, end exclusive) that ``learned_role`` wrote, end marks included; the loss is
    masked everywhere else.

    Equal conversations are all prompt, with empty completions; so is the completion of one
    that merely ends earlier.  A pair without its other side has an empty prompt.  A null text
    counts as empty, a null role as ``user``, and turns without a number come first.  Repeated
    rows count once; other rows that repeat a turn's number follow each other by role and text.
    Rows without ``pair_id`` or ``preferred`` belong to no pair.
    """
    turns = turns.filter("pair_id is not null and preferred is not null").select(
        "pair_id", "preferred", F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    said = F.sort_array(F.collect_set(F.struct("role", "text")))
    sides = turns.groupBy("pair_id", "turn", "preferred").agg(said.alias("said"))
    both = sides.groupBy("pair_id", "turn").agg(((F.count("*") == 2) & (F.min("said") == F.max("said"))).alias("same"))
    parting = both.groupBy("pair_id").agg(F.min(F.when(~F.col("same"), F.col("turn"))).alias("parting"))
    turns = turns.join(parting, "pair_id").withColumn("shared", F.coalesce(F.col("turn") < F.col("parting"), F.lit(True)))
    turns = turns.filter("preferred or not shared").withColumn("line", F.concat(_head(F.col("role")), "text", F.lit(END)))
    order = Window.partitionBy("pair_id", "preferred", "shared").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("end", F.sum(F.length("line")).over(order))
    span = F.struct((F.col("end") - F.length("line") + F.length(_head(F.col("role")))).alias("start"), (F.col("end") - 1).alias("end"))

    def text(which: Column) -> Column:
        lines = F.sort_array(F.collect_list(F.when(which, F.struct("place", "line"))))
        return F.array_join(F.transform(lines, lambda x: x["line"]), "")

    def loss(which: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(which & (F.col("role") == learned_role), span))).cast(SPANS)

    chosen, rejected = F.col("preferred") & ~F.col("shared"), ~F.col("preferred") & ~F.col("shared")
    return turns.groupBy("pair_id").agg(
        text(F.col("shared")).alias("prompt"), text(chosen).alias("chosen"), text(rejected).alias("rejected"),
        loss(chosen).alias("chosen_loss"), loss(rejected).alias("rejected_loss"))

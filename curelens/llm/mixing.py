"""Mixing sources to target weights by a temperature on their token shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from curelens.llm.components import stored

#: Exponents tried at once; each round narrows the range to one of their gaps.
EXPONENTS = 32
#: Above 1 large sources gain; at this exponent the largest one is nearly all of the mixture.
MOST_EXPONENT = 64.0
ROUNDS = 5
#: A plan with so few rows (about 40 bytes each) is sent to all executors.
BROADCAST_ROWS = 100_000


def word_count() -> Column:
    """Words of the text, as a measure of its tokens; 0 for a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def _figures(totals: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float]]:
    """For each exponent, the entropy of the weights (nats) and the ratio between the most
    and the least repeated source, in one pass over the totals."""
    table = totals.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent"))
    raised, repeats = F.pow("share", "exponent"), F.pow("share", F.col("exponent") - 1)
    rows = table.groupBy("exponent").agg(
        F.log(F.sum(raised)) - F.sum(raised * F.col("exponent") * F.log("share")) / F.sum(raised), F.try_divide(F.max(repeats), F.min(repeats)))
    return {exponent: (entropy, spread) for exponent, entropy, spread in rows.collect()}


def solve_exponent(totals: DataFrame, target_entropy: float | None, most_repeats: float | None) -> float:
    """The smallest exponent that meets the limits.

    Entropy and repetition both fall as the exponent grows from 0 (equal weights) to 1 (the
    corpus as it is).  Beyond 1 entropy falls further, but repetition rises again.  Limits that no
    exponent meets raise an error.  The range is cut into ``EXPONENTS`` gaps at a time instead of two.
    """
    def meets(entropy: float, spread: float | None) -> bool:
        return (target_entropy is None or entropy <= target_entropy) and (
            most_repeats is None or high > 1 or spread is not None and spread <= most_repeats)

    low, high = 0.0, 1.0
    ends = _figures(totals, [1.0, MOST_EXPONENT])
    if ends and not meets(*ends[1.0]):
        low, high = 1.0, MOST_EXPONENT
        if not meets(*ends[MOST_EXPONENT]):
            raise ValueError(f"no weights of these sources have an entropy of {target_entropy} or less")
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / EXPONENTS for i in range(EXPONENTS + 1)]
        figures = _figures(totals, tried)
        at = next((i for i, x in enumerate(tried) if x in figures and meets(*figures[x])), EXPONENTS)
        low, high = tried[max(at - 1, 0)], tried[at]
        if at == 0:
            break
    if low >= 1 and most_repeats is not None and not (_figures(totals, [high])[high][1] or float("inf")) <= most_repeats:
        raise ValueError(f"an entropy of {target_entropy} needs more than {most_repeats} repeats")
    return high


def mix_plan(documents: DataFrame, size: Column | None = None, target_entropy: float | None = None,
             most_repeats: float | None = None, budget: int | None = None, blocks: int = 256, seed: int = 0) -> DataFrame:
    """How often each block of each source is used.

    A source's weight is its share of the tokens to the power of an exponent, chosen by
    :func:`solve_exponent`, over the sum of all.  Its documents are dealt into ``blocks`` by a
    hash.  Each pass over the source takes the blocks in a new random order until the source's
    part of the ``budget`` (tokens) is used up, to the nearest block.  Without a budget the mix
    is as small as it can be with every document used at least once.

    Returns ``source``, ``block``, ``weight`` and ``copies``.  A null source is a source of its
    own.  Sources without any token have weight 0 and are used once.
    """
    size = word_count() if size is None else size
    cells = documents.select("source", _block(blocks, seed), size.alias("tokens"))
    cells = stored(cells.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    totals = cells.groupBy("source").agg(F.sum("tokens").alias("total"))
    full = totals.filter("total > 0")
    corpus = full.agg(F.sum("total")).first()[0] or 1
    full = stored(full.withColumn("share", F.col("total") / F.lit(float(corpus))), "totals")
    exponent = solve_exponent(full, target_entropy, most_repeats)
    raised = F.pow("share", F.lit(exponent))
    norm, least = full.agg(F.sum(raised), F.min(raised / F.col("total"))).first()
    tokens = float(budget) if budget is not None else (norm / least if least else 0.0)
    passes = full.select("source", (raised / F.lit(norm or 1.0)).alias("weight"),
                         (raised / F.lit(norm or 1.0) * F.lit(tokens) / F.col("total")).alias("passes"), "total")
    cells = cells.withColumnRenamed("source", "name")
    cells = cells.join(passes, F.col("name").eqNullSafe(F.col("source")), "left")
    whole = F.floor("passes")
    order = Window.partitionBy("name").orderBy(F.xxhash64(F.lit(seed + 1), "block", whole), "block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    last = (before + F.col("tokens") / 2 <= (F.col("passes") - whole) * F.col("total")) & (F.col("tokens") > 0)
    copies = F.when(F.col("passes").isNull(), 1).otherwise(whole + last.cast("long"))
    return cells.select(F.col("name").alias("source"), "block", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                        copies.cast("int").alias("copies"))


def _block(blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(blocks)).cast("int").alias("block")


def mix(documents: DataFrame, plan: DataFrame, blocks: int = 256, seed: int = 0) -> DataFrame:
    """``documents`` repeated as the plan says, with ``blocks`` and ``seed`` as in :func:`mix_plan`.

    Adds ``mix_copy``, from 0 up, and ``mix_weight``, the weight of the source; columns of these
    names that the documents have already are replaced, and others may have any name.  Rows that
    repeat each other are used equally often.
    """
    made = ("mix_weight", "mix_copy")
    kept = [column for column in documents.columns if column not in made]
    prefix = "_" * (1 + max((len(column) for column in kept), default=0))  # longer than any name there is
    source, block, place, copies, weight = (prefix + name for name in ("source", "block", "place", "copies", "weight"))
    plan = stored(plan.filter("copies > 0"), "plan").toDF(source, block, weight, copies)
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    placed = documents.select(*[F.col(f"`{column}`") for column in kept], _block(blocks, seed).alias(place))
    joined = placed.join(plan, F.col("source").eqNullSafe(F.col(source)) & (F.col(place) == F.col(block)))
    return joined.select(*[F.col(f"`{column}`") for column in kept], F.col(weight).alias("mix_weight"),
                         F.explode(F.sequence(F.lit(0), F.col(copies) - 1)).alias("mix_copy"))

"""Training text mixed from several sources to target weights.

The mix is a sequence of slots, each filled by a block of words from one source. Multiples of
the golden ratio, which cover an interval evenly however many are taken, are mapped through the
sources' cumulative targets: the source whose share a point falls into gets the slot. So every
stretch of the mix holds the sources in nearly their target proportions. A source's slots are
numbered, its documents are shuffled and cut into as many blocks of equal length, and the
blocks are joined to the slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.sources.stage import checkpointed
from aislewise.llm.running import running_total

CIRCLE = 1 << 32
GOLDEN = 2_654_435_769  # CIRCLE divided by the golden ratio
MOST_SLOTS = 1 << 31


def word_count(text: Column | str) -> Column:
    """Number of words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """One row (``source``, ``weight``) per source: sources in code point order, NULL last, get
    the weights in turn, again from the first when they run out."""
    sources = docs.select(F.struct(F.col(source_col).isNull(), F.col(source_col).alias("source")).alias("key")).distinct()
    turn = running_total(sources, [], ["key"], F.lit(1), "turn", "of")
    return turn.select("key.source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("turn") % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_passes: int = 2,
                   source_col: str = "source", size_col: str = "size") -> DataFrame:
    """One row per source of ``docs``: ``source``, ``source_size`` (its words) and ``target``,
    the words that the mix should take from it.

    All sources together get ``share`` times their words, dealt by ``weights`` (``source``,
    ``weight``). None gets more than ``most_passes`` times its own words; what it cannot take is
    dealt over the others by weight, until none is above. Sources without a positive weight get
    nothing. If all of them are full, the mix is smaller than asked for.
    """
    key = F.struct(F.col(source_col).alias("source"))
    sizes = docs.groupBy(key.alias("key")).agg(F.coalesce(F.sum(size_col), F.lit(0)).alias("source_size"))
    weighed = weights.select(F.struct("source").alias("key"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    sources = checkpointed(sizes.join(weighed, "key", "left").fillna(0.0, "weight"))
    most, rate = F.col("source_size") * float(most_passes), 0.0
    while True:  # each pass fills at least one more source, or is the last
        full = most <= rate * F.col("weight")
        row = sources.agg(F.sum("source_size").alias("size"), F.sum(F.when(full, most).otherwise(0.0)).alias("full"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        raised = (share * row["size"] - row["full"]) / row["open"] if row["open"] else rate
        if raised <= rate * (1 + 1e-12):
            break
        rate = raised
    return sources.select("key.source", "source_size", F.least(most, rate * F.col("weight")).alias("target"))


def _slots(quotas: DataFrame, total: int, block: int) -> DataFrame:
    """One row (``key``, ``slot``, ``turn``, ``turns``) per slot: its source and its number among
    the source's slots."""
    spark, count = quotas.sparkSession, -(-total // block)
    if count >= MOST_SLOTS:
        raise ValueError(f"{count} slots are too many; use longer blocks")
    spans = checkpointed(running_total(quotas, [], ["key"], F.col("quota"), "low", "all"))
    # sources are looked up by stretches of the circle, about four for each source
    stretch = max(1, total // (4 * spans.count() + 1000))
    places = spans.select("key", "low", (F.col("low") + F.col("quota")).alias("high")).withColumn(
        "stretch", F.explode(F.sequence(F.expr(f"low DIV {stretch}"), F.expr(f"(high - 1) DIV {stretch}"))))
    points = spark.range(1, count + 1).select(
        F.col("id").alias("slot"),
        F.floor((F.col("id") * GOLDEN % CIRCLE) / float(CIRCLE) * total).alias("point"))
    dealt = points.withColumn("stretch", F.expr(f"point DIV {stretch}")).join(places, "stretch").where(
        "point >= low AND point < high").select("key", "slot")
    # every source opens the mix with one slot, so that no small one is left out
    opened = dealt.unionByName(spans.select("key", F.lit(0).cast("long").alias("slot")))
    return running_total(opened, ["key"], ["slot"], F.lit(1), "turn", "turns")


def mix_sources(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size", block: int | None = None, seed: int = 7) -> DataFrame:
    """The mix, one row per piece of a document: ``slot`` (the mix in order; every source has a
    slot 0), ``source``, the id, ``pass`` (0 where the document is used for the first time),
    ``first_word`` and ``words``.

    ``targets`` is what ``source_targets`` returns. A source's pieces add up to its target,
    rounded to whole words. Its documents are taken in shuffled order, the same in every run and
    every pass, and none is used again before all others of its source were. ``block`` is the
    words of a slot, by default the cube root of the mix, so that slots grow slowly in length
    and number. Documents without words (NULL size counts as 0) are in no slot. Repeated ids are
    mixed as rows of their own.
    """
    key = F.struct(F.col(source_col).alias("source"))
    quotas = checkpointed(targets.select(F.struct("source").alias("key"), "source_size",
                                         F.round("target").cast("long").alias("quota")).where("quota > 0"))
    total = quotas.agg(F.sum("quota")).first()[0] or 0
    slots = checkpointed(_slots(quotas.select("key", "quota"), total, block or max(1, round(total ** (1 / 3)))))
    plan = quotas.join(slots.groupBy("key").agg(F.count("*").alias("turns")), "key")
    drawn = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(size_col).alias("size"),
                        F.xxhash64(F.lit(seed), id_col).alias("draw")).where("size > 0")
    laid = running_total(drawn, ["key"], ["draw", "id", "size"], F.col("size"), "start", "of").join(checkpointed(plan), "key")
    used = laid.withColumn("pass", F.explode(F.expr("sequence(0L, (quota - 1) DIV source_size)"))).select(
        "key", "id", "quota", "turns", "pass", (F.col("start") + F.col("pass") * F.col("source_size")).alias("begin"),
        F.least("quota", F.col("start") + F.col("pass") * F.col("source_size") + F.col("size")).alias("end")).where("begin < end")
    # block k of a source ends where block k + 1 starts, at the nearest whole word
    edge = "CAST(round({} * (quota / turns)) AS BIGINT)"
    near = "CAST({} * (turns / quota) AS BIGINT)"
    pieces = used.withColumn("turn", F.explode(F.expr(
        f"sequence(greatest(0L, {near.format('begin')} - 1), least(turns - 1, {near.format('end')} + 1))"))).select(
        "key", "turn", "id", "pass", "begin", F.greatest("begin", F.expr(edge.format("turn"))).alias("from"),
        F.least("end", F.expr(edge.format("(turn + 1)"))).alias("to")).where("from < to")
    return pieces.join(slots.select("key", "turn", "slot"), ["key", "turn"]).select(
        "slot", "key.source", F.col("id").alias(id_col), "pass", (F.col("from") - F.col("begin")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("words"))

"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Multiples of the golden ratio spread evenly over
the unit interval; slot ``i`` takes the i-th of them and belongs to the source
whose share of the interval it falls into. So at every length the mix holds
the sources in nearly the wanted proportions. The documents of a source, in
hash order, form one line of words that is cut into blocks of equal length;
the r-th slot of a source takes its r-th block.

Everything is a DataFrame operation. A source may hold most of the rows: its
documents and its slots are ranked in small ranges, joined by running totals
of the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import checkpointed, written

WORD = r"[^\x20\x09-\x0D]+"

#: Blocks of a small source, and the longest block in words.
BLOCKS_PER_SOURCE = 1_024
LONGEST_BLOCK = 4_096
BLOCK_WORDS = f"greatest(1, least({LONGEST_BLOCK}, source_size div {BLOCKS_PER_SOURCE}))"
#: Slots that one range ranks.
SLOT_RANGE = 1 << 16
#: More slots than a source's exact share that make sure of its last block.
SPARE_SLOTS = 8
#: Words of the mix in one part of its output, unless the session asks for more parts.
PART_WORDS = 1 << 24


def golden_point(slot: Column) -> Column:
    """The fractional part of ``slot`` times the golden ratio, to 32 bits.

    The product stays below 2^63; the points repeat after 2^31 slots.
    """
    return F.pmod(F.pmod(slot, F.lit(1 << 31)) * F.lit(2654435769), F.lit(1 << 32)) / F.lit(2.0 ** 32)


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: how many words the mix takes from each source.

    ``sized`` has ``source`` and ``size``. Sources in code point order, null
    last, weigh ``weights``, repeating, and share ``share`` times all words.
    No target exceeds ``most`` times its source's size; what is cut off goes
    to the others by weight. That leaves one level for all: a target is the
    lower of its limit and its weight times the level.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = (sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.pmod(number - 1, F.lit(len(weights))) + 1)))
        .withColumn("limit", F.col("source_size") * F.lit(most))
        .withColumn("limit_level", F.col("limit") / F.col("weight")))
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    lower = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    level = ((total - F.coalesce(F.sum("limit").over(lower), F.lit(0.0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.when(F.col("level") <= F.col("limit_level"), F.col("level"))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(fits).over(Window.partitionBy()))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))
                    .alias("target")))


def _running_total(rows: DataFrame, value: str, range_column: str, order: list) -> Column:
    """Sum of ``value`` over earlier rows of the same source and range."""
    window = (Window.partitionBy("source", range_column).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _range_totals(rows: DataFrame, value: Column, range_column: str) -> DataFrame:
    """What all earlier ranges of the same source sum up to."""
    before = (Window.partitionBy("source").orderBy(range_column)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.groupBy("source", range_column).agg(value.alias("_sum"))
            .select(F.col("source").alias("_source"), F.col(range_column).alias("_range"),
                    F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("before")))


def schedule_slots(targets: DataFrame) -> DataFrame:
    """``slot, source, rank, block_words`` of the mix, from ``source_targets``."""
    planned = (targets.where("source_size > 0 AND target > 0")
               .withColumn("block_words", F.expr(BLOCK_WORDS))
               .withColumn("n_blocks", F.least(
                   F.round(F.col("target") / F.col("block_words")).cast("long"),
                   F.expr("2 * source_size div block_words")))
               .where("n_blocks > 0"))
    n_slots, fewest = planned.agg(F.coalesce(F.sum("n_blocks"), F.lit(0)), F.min("n_blocks")).first()
    if n_slots:
        n_slots += SPARE_SLOTS * n_slots // fewest + SPARE_SLOTS
    order = Window.orderBy(F.col("source").asc_nulls_last())
    upper = (F.sum("n_blocks").over(order.rowsBetween(Window.unboundedPreceding, 0))
             / F.sum("n_blocks").over(Window.partitionBy()))
    shares = planned.withColumn("upper", upper).withColumn(
        "lower", F.coalesce(F.lag("upper").over(order), F.lit(0.0)))

    # Slots find their source through 4,096 cells of the unit interval.
    cell = F.floor(F.col("lower") * 4096), F.floor(F.least(F.col("upper"), F.lit(0.9999999)) * 4096)
    cells = shares.withColumn("cell", F.explode(F.sequence(*cell)))
    slots = (targets.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("point", golden_point(F.col("slot")))
             .withColumn("cell", F.floor(F.col("point") * 4096)))
    dealt = (slots.join(cells, "cell").where("lower <= point AND point < upper")
             .select("slot", "source", "n_blocks", "block_words",
                     F.expr(f"slot div {SLOT_RANGE}").alias("slots"), F.lit(1).alias("one")))
    ranges = _range_totals(dealt, F.count("*"), "slots")
    ranked = dealt.withColumn("rank", _running_total(dealt, "one", "slots", ["slot"]))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("slots") == F.col("_range"))
    return (ranked.join(ranges, same).withColumn("rank", F.col("rank") + F.col("before"))
            .where("rank < n_blocks").select("slot", "source", "rank", "block_words"))


def line_up(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``line_start``, the words before each document in its source's line,
    and the source's ``source_size`` and ``target``.

    ``sized`` has ``source, size`` and ``key``, a hash that gives the order. What
    belongs to a source comes with the ranges of its line, so no join brings all
    documents of a source together.
    """
    ranged = sized.withColumn("keys", F.shiftrightunsigned("key", 48))
    ranges = _range_totals(ranged, F.sum("size"), "keys").join(
        targets.withColumnRenamed("source", "_of"), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("keys") == F.col("_range"))
    start = _running_total(ranged, "size", "keys", ["key", "doc_id", "size"])
    return (ranged.withColumn("line_start", start).join(ranges, same)
            .withColumn("line_start", F.col("line_start") + F.col("before"))
            .drop("keys", "_source", "_range", "before"))


def mix_pieces(lined: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix: which words of which document each slot takes.

    ``lined`` comes from ``line_up``. Adds ``slot, from_word, n_words`` to its
    columns, one row for each document and slot that meet. A source's line is
    run through twice at most, so nothing is taken more often.
    """
    slots = schedule_slots(targets)
    placed = (lined.where("size > 0").withColumn("block_words", F.expr(BLOCK_WORDS))
        .withColumn("turn", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("start", F.expr("line_start + turn * source_size"))
        .withColumn("block", F.explode(F.expr(
            "sequence(start div block_words, (start + size - 1) div block_words)"))))
    taken = slots.select("slot", F.col("source").alias("_source"), F.col("rank").alias("_rank"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_rank"))
    first = F.expr("greatest(start, block * block_words)")
    end = F.expr("least(start + size, (block + 1) * block_words)")
    return placed.join(taken, same).select(
        *lined.columns, "slot", (first - F.col("start")).alias("from_word"),
        (end - first).alias("n_words"))


def size_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` of each row, saved so that texts are read once.

    A null text has size 0.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return checkpointed(docs.select("doc_id", "source", words.alias("size"),
                                    F.xxhash64("doc_id", "text").alias("key")))


def mixed_words(docs: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included. Documents without words are taken 0 times; null is a source like
    any other. Rows that are repeated exactly are documents of their own.
    """
    sized = size_documents(docs)
    targets = checkpointed(source_targets(sized, weights, share))
    lined = line_up(sized, targets)
    taken = (mix_pieces(lined, targets).groupBy("source", "line_start")
             .agg(F.sum("n_words").alias("taken"))
             .select(F.col("source").alias("_source"), F.col("line_start").alias("_start"), "taken"))
    same = (F.col("source").eqNullSafe(F.col("_source")) & (F.col("line_start") == F.col("_start"))
            & (F.col("size") > 0))
    return (lined.join(taken, same, "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Whole documents in the order of the mix, with the columns of ``docs``.

    A document comes once for each time the mix takes its first word: up to
    twice, or not at all. Rows that share id and text share out their turns.
    """
    sized = size_documents(docs)
    targets = checkpointed(source_targets(sized, weights, share))
    turns = written(mix_pieces(line_up(sized, targets), targets).where("from_word = 0")
                    .groupBy(F.col("key").alias("_key")).agg(F.sort_array(F.collect_list("slot")).alias("_slots")),
                    "turns")
    # Slots are spread evenly, so parts of equal length need no sample of the texts.
    last, words = turns.agg(F.max(F.array_max("_slots"))).first()[0] or 0, targets.agg(F.sum("target")).first()[0]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(words or 0) // PART_WORDS)
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("_key"))
    copies = Window.partitionBy("_key")
    return (keyed.join(turns, "_key")
            .withColumn("_copy", F.row_number().over(copies.orderBy("_key")) - 1)
            .withColumn("_copies", F.count("*").over(copies))
            .withColumn("_slots", F.filter(
                "_slots", lambda slot, at: F.pmod(at, F.col("_copies")) == F.col("_copy")))
            .select("doc", F.explode("_slots").alias("_slot"))
            .repartitionById(parts, F.expr(f"int(_slot * {parts} div {last + 1})"))
            .sortWithinPartitions("_slot").select("doc.*"))

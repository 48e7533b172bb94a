"""Mix sources of documents to target weights, block by block.

Each source's words are packed into blocks of fixed length.  The mixture is cut
into output shards; each shard draws how many of its slots go to which source,
and a source's slots walk through its blocks in a pseudorandom order.  All steps
are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm.scratch import Scratch

BLOCK_WORDS = 128
SHARD_SLOTS = 1024
SHARE = 1.5  # words of the mixture for each word of input
WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
MOST_REPEATS = 2
RUN_SLOTS = 50_000  # slots of one source that one row spells out
PACK_DOCS = 5_000  # documents that are numbered together
WORD = r"[^\x20\x09-\x0D]+"
SWAPS = 32  # rounds that put a source's blocks in random order


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words that each source gives to the mixture.

    ``sizes`` has ``source`` and ``source_size``, one row for each source.  Targets
    follow the weights up to ``MOST_REPEATS`` times the source's size; what is
    left over goes to the other sources by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = sizes.withColumn("weight", weights[(F.row_number().over(ordered) - 1) % len(WEIGHTS)].cast("double")).withColumn(
        "most", F.col("source_size") * float(MOST_REPEATS))
    # In order of room for each unit of weight, a source is full if an equal share of
    # what the fuller ones leave would exceed its room.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    left = (F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("most").over(before), none)).alias("left")
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), none)
    levelled = weighed.select("source", "source_size", "weight", "most", left, (left / open_weight).alias("level"))
    full = F.col("most") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return levelled.select("source", "source_size", F.when(full, F.col("most")).otherwise(
        level * F.col("weight")).alias("target"))


def pack_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``start``: the words of the same source before the document.

    Documents are numbered in packs, and packs by their totals, so that no task
    holds a whole source.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = scratch.save(sized, "sizes")
    packs = max(1, sized.count() // PACK_DOCS)
    packed = sized.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(packs)))
    totals = packed.groupBy("source", "pack").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("_source"), F.col("pack").alias("_pack"),
                            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "pack").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return packed.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("pack") == F.col("_pack"))).select(
        "doc_id", "source", "size", (F.col("offset") + F.col("inner")).alias("start"))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 puts ``index``; every ``key`` (a long) has its own.

    Swap-or-not shuffle: each round pairs the indices that add up to its own number
    and swaps both of a pair or neither, so no two ever meet.
    """
    def swapped(at: Column, swap: Column) -> Column:
        other = F.pmod(F.xxhash64(key, swap) % size - at, size)
        return F.when(F.xxhash64(swap, key, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index, swapped)


def draw_slots(targets: DataFrame, seed: int) -> DataFrame:
    """The mixture's slots: ``shard``, ``source``, ``turn`` and the ``block`` that fills the slot.

    Each of a source's turns falls into a shard of its own draw, so a shard's counts
    of the sources are multinomial while every source keeps its total.  A source's
    turns go through its blocks in a pseudorandom order and come back to a block, in
    another order, only after all others had their turn.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    filled = targets.where("source_size > 0 and target > 0").select(
        "source", blocks.alias("blocks"), F.round(F.col("target") / F.col("source_size") * blocks).cast("long").alias("turns"))
    shards = F.ceil(F.sum("turns").over(Window.partitionBy()) / SHARD_SLOTS)
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A large source has more turns than one row may hold or one task should make.
    runs = filled.where("turns > 0").withColumn("shards", shards).withColumn(
        "run", F.explode(F.expr(f"sequence(0L, (turns - 1) div {RUN_SLOTS})"))).repartition(tasks, "source", "run")
    slots = runs.withColumn("turn", F.explode(F.expr(
        f"sequence(run * {RUN_SLOTS}, least(turns, (run + 1) * {RUN_SLOTS}) - 1)")))
    passed = F.floor(F.col("turn") / F.col("blocks"))
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "source", "turn"), F.col("shards")).alias("shard"), "source", "turn",
        permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source", passed)).alias("block"))


def numbered_slots(slots: DataFrame) -> DataFrame:
    """``slots`` with the place ``slot`` of each in its shard, from 1; the sources of a shard stand in random order."""
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("turn", "source", "shard"), "source", "turn")
    return slots.withColumn("slot", F.row_number().over(shuffled))


def fill_slots(packed: DataFrame, slots: DataFrame) -> DataFrame:
    """The pieces of documents in every slot; ``packed`` is that of ``pack_documents``, ``slots`` that of ``draw_slots``."""
    numbered = numbered_slots(slots).select("shard", "slot", F.col("source").alias("_source"), "block")
    first = F.greatest("start", F.col("piece") * BLOCK_WORDS)
    pieces = packed.where("size > 0").withColumn("piece", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))).select(
        "doc_id", "source", "size", "start", "piece", (first - F.col("start")).alias("first_word"),
        (F.least(F.col("start") + F.col("size"), (F.col("piece") + 1) * BLOCK_WORDS) - first).alias("words"))
    same_block = F.col("source").eqNullSafe(F.col("_source")) & (F.col("piece") == F.col("block"))
    return pieces.join(numbered.hint("merge"), same_block).select(  # slots grow with the mixture, whatever their estimated size
        "shard", "slot", "source", "block", "doc_id", "size", "start", "first_word", "words")


def _mix(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Packed documents, targets of the sources, and the mixture."""
    packed = pack_documents(docs, scratch := Scratch(docs.sparkSession, "mixing"))
    packed = scratch.save(packed, "packed")
    targets = scratch.save(source_targets(packed.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    return packed, targets, scratch.save(fill_slots(packed, draw_slots(targets, seed)), "mixture")


def mix_blocks(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixture itself: a row for each piece of a document in a slot.

    ``shard`` and ``slot`` (from 1 in each shard) tell the place in the mixture,
    ``source`` and ``block`` what fills it.  The piece has ``words`` words of
    ``doc_id`` from ``first_word`` on, counted from 0; pieces of a slot follow each
    other by ``start``, the words of the source before the document.  ``size`` is
    the document's.
    """
    return _mix(docs, seed)[2]


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """What the mixture of ``mix_blocks`` takes of every document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words the source should give) and ``taken`` (words the mixture takes, repeats
    counted).  The same input and seed give the same mixture.  A null text has no
    words; documents without a source form one source, the last.  Repeated rows
    count each; other columns are not read.
    """
    packed, targets, mixture = _mix(docs, seed)
    none = packed.select("doc_id", "source", "size", "start", F.lit(0).cast("long").alias("words"))
    document = ["doc_id", "source", "size", "start"]
    taken = mixture.select(*document, "words").unionByName(none.where("size > 0")).groupBy(*document).agg(
        F.sum("words").alias("taken")).drop("start")
    empty = none.where("size = 0").drop("start").withColumnRenamed("words", "taken")
    of_source = targets.withColumnRenamed("source", "_source")
    return taken.unionByName(empty).join(of_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with every row repeated as often as the mixture takes it, on average; columns stay as they are.

    A row taken 1.3 times comes once or, in three of ten cases, twice.  Rows of a
    source with less than its own size to give are left out at the same rate;
    rows without words go.  Of rows with the same ``doc_id`` each is repeated by
    their mean.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed), F.lit("copies"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    copies = mix_sources(docs, seed).where("taken > 0").groupBy("doc_id").agg(
        (F.sum("taken") / F.sum("size")).alias("times")).select(
        F.col("doc_id").alias("taken_id"), F.floor(F.col("times") + chance).cast("int").alias("copies")).where("copies > 0")
    return docs.select(F.struct("*").alias("document")).join(
        copies.hint("shuffle_hash"), F.col("document.doc_id").eqNullSafe(F.col("taken_id"))).select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")

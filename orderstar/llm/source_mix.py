"""A reproducible mix of sources to target weights, by a low-discrepancy schedule.

Golden-ratio points, mapped through the cumulative shares of the sources, say slot by slot
which source comes next; any stretch of the schedule holds the sources close to their shares.
The k-th slot of a source takes the k-th block of its documents, which were shuffled by a
hash and cut into blocks of equal word counts, going round again after the last block.  The
last block taken is cut so that every source gives its target to the word.  ``in_order`` gives
the mix itself, slot by slot, and ``mix`` what it takes of each document.

Only built-in functions are used.  Running sums and ranks are built in two levels (sums per
hash range or stretch of slots, then inside each), so a source with most rows is spread out.
Windows over whole sources see one row per source and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.tables import WORD_PATTERN, stored

WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 4096
LEAST_BLOCKS = 64  # small sources get shorter blocks, so that their share can be met
SHUFFLE_RANGES_BITS = 12
STRETCH_BITS = 12
CELLS = 1024
_SEED = 17
_GOLDEN = (5**0.5 - 1) / 2
# (2**20 * golden ratio) modulo 1, from integer arithmetic: keeps late slots exact.
_GOLDEN_20 = ((11400714819323198485 << 20) % (1 << 64)) / (1 << 64)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], epochs: float, max_passes: int) -> DataFrame:
    """One row per source: number, source_size, target and the layout of its blocks.

    Sources in code point order, null last, take the weights in turn.  ``epochs`` times all
    words are shared by weight; a source stops at ``max_passes`` times its size and the rest
    is shared again.  Sorted by how soon they fill up, the full sources are a prefix."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = rows.select("source", "source_size", number.cast("long").alias("number"), weight.alias("weight"))
    rows = rows.withColumn("most", (max_passes * F.col("source_size")).cast("double"))
    every = Window.partitionBy(F.lit(0))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    so_far = filling.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*",
        (epochs * F.sum("source_size").over(every)).alias("wanted"),
        F.sum("most").over(so_far).alias("full_words"),
        (F.sum("weight").over(every) - F.sum("weight").over(so_far)).alias("open_weight"),
    )
    full = F.col("full_words") + F.col("open_weight") * F.col("most") / F.col("weight") <= F.col("wanted")
    rows = rows.withColumn("full", full)
    level = (F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)) / F.sum(
        F.when(F.col("full"), 0.0).otherwise(F.col("weight"))
    ).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", level * F.col("weight")))
    rows = rows.select("source", "number", "source_size", target.alias("target"))
    rows = rows.withColumn("quota", F.round("target").cast("long"))
    rows = rows.withColumn("block_words", F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"source_size div {LEAST_BLOCKS}"))))
    rows = rows.withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
    rest = F.expr("if(source_size = 0, 0, quota % source_size)")
    return rows.withColumn(
        "slots", F.expr("if(source_size = 0, 0, quota div source_size)") * F.col("blocks") + F.ceil(rest / F.col("block_words"))
    )


def schedule(sources: DataFrame) -> DataFrame:
    """(slot, number, rank): which source each slot of the mix draws on, and how many slots of
    that source came before.  Sources the points left a few slots short get them at the end."""
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    upto = F.sum("slots").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)) / F.lit(float(max(total, 1)))
    shares = sources.where("slots > 0").select("number", "slots", upto.alias("share_to"))
    shares = shares.withColumn("share_from", F.col("share_to") - F.col("slots") / F.lit(float(max(total, 1))))
    # Points and shares meet by equal cells of the unit interval.
    last_cell = F.least(F.lit(CELLS - 1), F.floor(F.col("share_to") * CELLS).cast("int"))
    first_cell = F.least(last_cell, F.greatest(F.lit(0), F.floor(F.col("share_from") * CELLS).cast("int")))
    shares = shares.withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
    point = F.pmod((F.col("id") % (1 << 20)) * F.lit(_GOLDEN) + F.shiftright("id", 20) * F.lit(_GOLDEN_20), F.lit(1.0))
    points = spark.range(total).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS).cast("int"))
    drawn = points.join(shares, "cell").where("point >= share_from and point < share_to").select(
        "slot", "number", F.shiftright("slot", STRETCH_BITS).alias("stretch")
    )
    drawn = stored(drawn, "drawn-slots")
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    per_stretch = drawn.groupBy("number", "stretch").agg(F.count(F.lit(1)).alias("drawn"))
    per_stretch = stored(per_stretch.withColumn("before", F.coalesce(F.sum("drawn").over(earlier), F.lit(0))), "slots-per-stretch")
    inside = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1
    ranked = drawn.withColumn("inside", inside).join(per_stretch, ["number", "stretch"]).select(
        "slot", "number", (F.col("before") + F.col("inside")).alias("rank")
    )
    reached = per_stretch.groupBy("number").agg(F.sum("drawn").alias("drawn"))
    short = sources.join(reached, "number", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
    short = short.select("number", F.explode(F.expr("sequence(drawn, slots - 1)")).alias("rank"))
    return ranked.unionByName(short.select((F.lit(total) + F.col("rank")).alias("slot"), "number", "rank"))


def _placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with their source's layout and the place of their first word in its stream."""
    shuffled = F.xxhash64(F.lit(_SEED), "doc_id")
    docs = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "row", "doc_id", "size", sizes["source"], "number", "source_size", "target", "block_words", shuffled.alias("order"),
        F.shiftrightunsigned(shuffled, 64 - SHUFFLE_RANGES_BITS).alias("range"),
    )
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = docs.groupBy("number", "range").agg(F.sum("size").alias("words"))
    ranges = stored(ranges.select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")), "words-per-range")
    inside = Window.partitionBy("number", "range").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return docs.join(ranges, ["number", "range"]).withColumn("start", F.col("before") + F.col("inside")).drop("range", "order", "inside", "before")


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _parts(
    documents: DataFrame, doc_id: str, text: str, source: str, weights: tuple[int, ...], epochs: float, max_passes: int
) -> DataFrame:
    """Each document's words by block and slot; ``slot`` is NULL for a block that isn't taken."""
    sizes = stored(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
            F.monotonically_increasing_id().alias("row"),  # tells repeated rows apart
        ),
        "document-sizes",
    )
    sources = stored(source_targets(sizes, weights, epochs, max_passes), "source-targets")
    # A slot takes one block of one pass, up to the source's quota.
    slots = schedule(sources).join(sources, "number").where("rank < slots").select(
        "slot", "number", F.expr("rank % blocks").alias("block"),
        (F.col("quota") - F.expr("rank div blocks") * F.col("source_size")).alias("taken_to"),
    )
    placed = _placed(sizes, sources)
    blocks = F.sequence(F.expr("start div block_words"), F.expr("(start + greatest(size, 1) - 1) div block_words"))
    parts = placed.withColumn("block", F.explode(blocks)).join(slots, ["number", "block"], "left")
    low = F.greatest("start", F.col("block") * F.col("block_words"))
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words"), "taken_to")
    to_word = F.when(F.col("slot").isNotNull(), high - F.col("start"))
    return parts.withColumn("from_word", low - F.col("start")).withColumn("to_word", to_word).withColumn("place", low)


def in_order(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    epochs: float = EPOCHS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """The mix itself: one row per run of words that a slot takes from a document, with slot,
    place, source, block, doc_id, from_word and to_word (exclusive).

    Sorted by slot and place the rows are the mix, and any stretch of it holds the sources close
    to their shares.  Null and empty texts are never taken; repeated rows are separate documents."""
    parts = _parts(documents, doc_id, text, source, weights, epochs, max_passes)
    return parts.where("to_word > from_word").select("slot", "place", "source", "block", "doc_id", "from_word", "to_word")


def mix(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    epochs: float = EPOCHS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, begins.

    ``taken`` counts the words the mix takes, repeats included; ``begins`` lists the slot and the
    place in it at which each pass begins the document, for mixes of whole documents.  Null and
    empty texts have size 0 and are never taken; null sources are one source; repeated rows are
    separate documents; an empty table gives an empty mix."""
    parts = _parts(documents, doc_id, text, source, weights, epochs, max_passes)
    taken = F.coalesce(F.greatest(F.lit(0), F.col("to_word") - F.col("from_word")), F.lit(0))
    begins = F.when((F.col("from_word") == 0) & (taken > 0), F.struct("slot", "place"))
    return parts.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum(taken).alias("taken"), F.array_sort(F.collect_list(begins)).alias("begins")  # one a pass at most
    ).drop("row")

"""Mix sources to target weights in fixed-length blocks, with SQL functions only.

Each source's words are packed into blocks of a fixed number of words.  The
output is a sequence of shards of equal numbers of slots.  Every shard draws how
many of its slots each source fills, and a source's slots, numbered through the whole
output, are mapped through a pseudorandom permutation of that source's block
numbers, so a block is used a second time only after every block was used once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored
from fuelgrid.operators.broadcast import checked_broadcast

#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: The mix holds this share of all words, and a source at most MAX_REPEATS times its own.
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: Words that one packing group holds on average; bounds a window's rows.
GROUP_WORDS = 1_000_000
#: Primes for the index permutations; a source uses the first that does not divide its block count.
STRIDES = (9_999_991, 9_999_973)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, source_size, target) for a table of one (source, source_size) row per source.

    Sources in code-point order (NULL last) take the repeating ``weights`` and
    divide ``share`` times all words by them.  A target stops at twice the
    source's size, and what it leaves is divided again among the rest: the
    sources that stop are those with the lowest limit per weight, so one pass in that
    order finds them.
    """
    in_order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    by_limit = Window.orderBy("per_weight", F.col("source").cast("binary").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limits = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
              .withColumn("limit", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
              .withColumn("per_weight", F.col("limit") / F.col("weight")))
    levels = (limits.withColumn("all_words", F.sum("source_size").over(everything) * F.lit(share))
              .withColumn("left", F.col("all_words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.when(F.col("left") <= F.col("open") * F.col("per_weight"),
                                          F.col("left") / F.col("open"))))
    # The first level at which nobody later stops is the common one; earlier sources stop at their limit.
    common = F.first("level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def pack(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All documents' sizes, those with words placed in their source's blocks, and the sources.

    The second table is (id, source, size, start): the document's words follow
    each other from word ``start`` of its source, counted in whole blocks of its
    packing group.  A source is packed in many groups of bounded size side by
    side, each ending with one short block, so a source that holds most rows
    is not one task's work.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    groups = F.ceil((F.col("source_size") + 1) / GROUP_WORDS)
    grouped = (sized.where("size > 0").alias("d")
               .join(checked_broadcast(totals).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
               .select("d.id", "d.source", "d.size", F.pmod(F.xxhash64("d.id"), groups).alias("group")))
    per_group = grouped.groupBy("source", "group").agg(
        F.ceil(F.sum("size") / BLOCK_WORDS).alias("blocks"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_group.withColumn("first_block", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))
    within = Window.partitionBy("source", "group").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (grouped.withColumn("local", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
              .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source"))
                    & (F.col("d.group") == F.col("o.group")))
              .select("d.id", "d.source", "d.size",
                      (F.col("o.first_block") * BLOCK_WORDS + F.col("d.local")).alias("start")))
    counts = per_group.groupBy("source").agg(F.sum("blocks").alias("blocks")).alias("b")
    sources = (source_targets(totals).alias("t")
               .join(counts, F.col("t.source").eqNullSafe(F.col("b.source")), "left")
               .select("t.source", "t.source_size", "t.target", F.coalesce("b.blocks", F.lit(0)).alias("blocks")))
    return sized, stored(placed, "packed"), stored(sources, "sources")


def draw_slots(sources: DataFrame, seed: int = 7) -> DataFrame:
    """(shard, slot, source, block): the block that fills each slot of the output.

    A shard's counts are a multinomial draw over the sources' shares of the
    blocks to take, made with one uniform number in each of as many equal
    strata as the shard has slots; that keeps each count within about one
    slot of its expectation, so the sum over shards stays near the target.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.col("target") / F.col("source_size") * F.col("blocks")
    shares = (sources.where("source_size > 0").withColumn("wanted", wanted)
              .withColumn("high", F.sum("wanted").over(running))
              .withColumn("slots", F.ceil(F.sum("wanted").over(everything)).cast("long"))
              .withColumn("low", F.col("high") - F.col("wanted")))
    # Shard s covers the strata s, s + shards, s + 2 * shards, ...: each shard spans all sources.
    shards = F.ceil(F.col("slots") / SHARD_SLOTS)
    first, last = F.floor("low").cast("long"), F.least(F.ceil("high").cast("long"), F.col("slots")) - 1
    # Long runs of strata are first cut into pieces, then into single ones, so no array is long.
    pieces = (shares.select("source", "blocks", "low", "high", "slots", shards.alias("shards"),
                            first.alias("from"), last.alias("to"))
              .withColumn("big", F.explode(F.sequence(F.floor(F.col("from") / 1_000_000), F.floor(F.col("to") / 1_000_000))))
              .withColumn("piece", F.explode(F.sequence(
                  F.floor(F.greatest(F.col("from"), F.col("big") * 1_000_000) / 1000),
                  F.floor(F.least(F.col("to"), F.col("big") * 1_000_000 + 999_999) / 1000)))))
    strata = (pieces.repartition("source", "piece")
              .withColumn("stratum", F.explode(F.sequence(F.greatest("from", F.col("piece") * 1000),
                                                          F.least("to", F.col("piece") * 1000 + 999)))))
    uniform = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 40)) / float(1 << 40)
    drawn = (strata.withColumn("at", F.least(F.col("stratum") + uniform, F.col("slots") - 1e-9))
             .where("at >= low and at < high")
             .select("source", "blocks", F.pmod("stratum", F.col("shards")).alias("shard"),
                     F.floor(F.col("stratum") / F.col("shards")).alias("slot"),
                     (F.col("stratum") - F.floor("low")).alias("turn")))
    turn = F.col("turn")
    stride = F.when(F.col("blocks") % STRIDES[0] != 0, F.lit(STRIDES[0])).otherwise(F.lit(STRIDES[1]))
    shift = F.pmod(F.xxhash64(F.lit(seed), "source", F.floor(turn / F.col("blocks"))), F.col("blocks"))
    block = F.pmod((turn % F.col("blocks")) * stride + shift, F.col("blocks"))
    return drawn.where(turn < F.lit(MAX_REPEATS) * F.col("blocks")).select(
        "shard", "slot", "source", block.alias("block"))


def pieces_in_blocks(placed: DataFrame) -> DataFrame:
    """(id, source, size, block, from_word, words): the part of each document in each block it touches."""
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    low = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return (placed.withColumn("block", F.explode(F.sequence(first, last)))
            .select("id", "source", "size", "block", (low - F.col("start")).alias("from_word"), (high - low).alias("words")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix of ``docs`` as (pieces, documents, sources).

    ``pieces`` has one row for each document piece of each filled slot: shard,
    slot, source, block, id, from_word, words.  ``documents`` is (id, source,
    size) and ``sources`` (source, source_size, target).  The same rows and
    seed give the same mix.  Texts without words fill no slot; a NULL source is
    a source of its own; an empty table gives an empty mix.  Ids are expected to
    be unique: rows that share one are reported together.
    """
    sized, placed, sources = pack(docs, id_col, text_col, source_col)
    slots, parts = draw_slots(sources, seed).alias("s"), pieces_in_blocks(placed).alias("p")
    # Slots are unfolded from a few rows, so the planner takes them for small; both sides must be shuffled.
    pieces = (parts.join(slots.hint("merge"), F.col("s.source").eqNullSafe(F.col("p.source")) & (F.col("s.block") == F.col("p.block")))
              .select("s.shard", "s.slot", "p.source", "p.block", "p.id", "p.from_word", "p.words"))
    return pieces, sized, sources.select("source", "source_size", "target")


def taken_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7) -> DataFrame:
    """(id, source, size, source_size, target, taken): how many words of each document the mix takes."""
    pieces, documents, sources = mix(docs, id_col, text_col, source_col, seed)
    taken = pieces.groupBy("id").agg(F.sum("words").alias("taken"))
    return (documents.alias("d")
            .join(checked_broadcast(sources).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .join(taken, "id", "left")
            .select("id", "d.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 7) -> DataFrame:
    """The mix as documents: one row for each continuous run of words drawn from a document, as its text.

    A document drawn in full twice comes out twice; words that were not drawn
    are left out, together with the white space after them, and what follows them is a row of its own.
    All columns of ``docs`` are kept.  Documents without a drawn word are absent.
    """
    pieces, documents, _ = mix(docs, id_col, text_col, source_col, seed)
    # A block's uses are numbered, so use 1 holds each drawn word once and use 2 the repeats.
    drawn = (pieces.groupBy("id", "from_word", "words").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("use", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))))
    # Within a run, a piece's first word minus the words drawn before it stays the same.
    before = Window.partitionBy("id", "use").orderBy("from_word").rowsBetween(Window.unboundedPreceding, -1)
    runs = (drawn.withColumn("run", F.col("from_word") - F.coalesce(F.sum("words").over(before), F.lit(0)))
            .groupBy("id", "use", "run").agg(F.min("from_word").alias("from_word"), F.sum("words").alias("words")))
    uses = (runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("from_word", "words"))).alias("_runs"))
            .join(documents.select("id", F.col("size").alias("_size")), "id")
            .withColumn("_whole", F.forall("_runs", lambda run: run["words"] == F.col("_size"))))
    words = F.split(F.col(text_col), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # White space before the first word would count as a first piece, so positions shift by one.
    led = F.when(F.col(text_col).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.transform("_runs", lambda run: F.array_join(F.slice(
        "_words", F.col("_led") + run["from_word"].cast("int") + 1, run["words"].cast("int")), ""))
    joined = docs.join(uses.withColumnRenamed("id", id_col), id_col)
    others = [F.col(c) for c in docs.columns if c != text_col]
    whole = joined.where("_whole").select(*others, text_col, F.explode("_runs")).drop("col")
    partial = (joined.where("not _whole").withColumn("_led", led).withColumn("_words", words)
               .select(*others, F.explode(cut).alias(text_col)))
    return whole.union(partial).select(*docs.columns)

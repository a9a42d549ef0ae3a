"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equal token count.  Sources get whole
numbers of blocks by highest quotients, the documents of a source are spread
over shards by a seeded hash, and each source's blocks are apportioned to its
shards the same way.  A shard lays its documents end to end in seeded order
and takes its quota of blocks from the front, going round again when the quota
exceeds the shard.  So a document is taken whole zero to ``max_repeats`` times,
and at most one document a shard is counted in part.  For texts these documents
are rounded: some are taken whole and the others not, so that none is cut and
the total of the source stays.

Only DataFrame functions are used.  Apart from the documents themselves, the
steps work on one row per source or shard; a source of n documents has about
sqrt(n) shards of about sqrt(n) documents, so a hot source fills many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.native import documents, keeping_columns, saved, text_of, words_of

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SEED = 20


def apportion(rows: DataFrame, group: list[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the whole ``seats`` of each group dealt to its rows by highest quotients.

    The quotients of a row are its weight over 1, 3, 5, ...  All that surely
    belong to the highest are counted by a formula; at most two per row are
    left to rank.  Ties go by the row's other columns.  A group whose weights
    sum to 0 gets nothing.
    """
    own = Window.partitionBy(*group)
    half = F.count(F.lit(1)).over(own) / 2
    share = F.col(weight) / F.sum(weight).over(own)
    least = F.coalesce(F.floor(share * F.greatest(F.col(seats) - half, F.lit(0)) + 0.5), F.lit(0))
    most = F.coalesce(F.floor(share * (F.col(seats) + half) + 0.5), F.lit(0))
    keys = rows.columns
    ranked = (
        rows.select("*", least.alias("_sure"), most.alias("_most"))
        .withColumn("_left", F.col(seats) - F.sum("_sure").over(own))
        .withColumn("_seat", F.explode_outer(F.when(
            F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") - 1))
    )
    order = own.orderBy(F.col("_quotient").desc_nulls_last(), *[F.col(k) for k in keys], "_seat")
    won = (F.row_number().over(order) <= F.col("_left")) & (F.col("_quotient") > 0)
    return (
        ranked.withColumn("_won", F.when(won, 1).otherwise(0))
        .groupBy(*keys).agg((F.max("_sure") + F.sum("_won")).alias("quota"))
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``(source, size)``: ``source_size``, ``n_docs`` and ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``max_repeats`` times its source's
    size; what is cut off goes to the others by weight.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    name = F.col("source").asc_nulls_last()
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    per = per.select("*", F.get(F.array(*map(F.lit, weights)), turn).alias("_weight"),
                     (F.col("source_size") * max_repeats).alias("_most"))
    # Fill all sources evenly: those that are full first stand first.  The
    # level rises while sources fill up and would fall after, so it is the largest.
    full_first = Window.orderBy(F.col("_most") / F.col("_weight"), name)
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = full_first.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    per = per.withColumn("_level", left / F.sum("_weight").over(rest))
    level = F.max("_level").over(Window.partitionBy())
    target = F.least(F.col("_most").cast("double"), level * F.col("_weight"))
    return per.select("source", "source_size", "n_docs", target.alias("target"))


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def _rounded(rows: DataFrame, plan: DataFrame, before: Column) -> DataFrame:
    """The plan of shards with every ``rest`` moved to the end of a document.

    ``rows`` are the documents by shard.  Those that a rest would cut are taken
    whole, shard by shard, until they make up for all the parts of their source;
    so its total changes by half of one such document at most.
    """
    rest = F.col("_plan.rest")
    cut = (
        rows.alias("d").join(plan.alias("p"), _same_source("d", "p") & (F.col("d._shard") == F.col("p._shard")))
        .select("d.*", "p._plan").withColumn("_before", before)
        .where((F.col("_before") < rest) & (rest < F.col("_before") + F.col("size")))
    )
    own = Window.partitionBy("source")
    middle = F.sum("size").over(own.orderBy("_shard")) - F.col("size") / 2
    taken = F.when(middle <= F.sum(rest - F.col("_before")).over(own), F.col("size")).otherwise(0)
    ends = cut.select("source", "_shard", (F.col("_before") + taken).alias("_end"))
    return plan.alias("p").join(
        ends.alias("e"), _same_source("p", "e") & (F.col("p._shard") == F.col("e._shard")), "left",
    ).select("p.source", "p._shard", F.when(F.col("p._plan").isNotNull(), F.struct(
        F.col("p._plan.repeats").alias("repeats"), F.coalesce("e._end", "p._plan.rest").alias("rest"))).alias("_plan"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, seed: int = SEED, size: str | None = None,
                whole: bool = False) -> DataFrame:
    """Add to each document what the mix takes of it.

    New columns: ``size`` (words; null text has none), ``source_size``,
    ``target`` (words wanted of its source), ``repeats`` (times it is taken
    whole), ``part`` (words taken from its start once more) and ``taken``
    (``repeats * size + part``).  Columns of those names in ``docs`` are
    replaced.  Documents without words take nothing; null is a source of its
    own; rows that repeat count each; an empty table gives an empty one.
    ``size`` may name a column that holds the number of words already.
    With ``whole``, ``part`` is 0 or the whole document, and a source's total
    can be off by half a document more.
    Equal input and seed give the same mix.
    """
    sized = docs.drop("source_size", "target", "repeats", "part", "taken").withColumn(
        "size", F.col(size) if size else F.size(words_of(text_of())).cast("long"))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    small = saved(sized.select("source", "size", order.alias("_order"), *["doc_id"] * whole))
    targets = source_targets(small, weights, max_repeats)
    total = F.sum("source_size").over(Window.partitionBy())
    quotas = apportion(
        targets.select("*", F.lit(0).alias("_all"), F.ceil(total / block_words).alias("_blocks")),
        ["_all"], "target", "_blocks")
    # A row per source: small enough to be kept, and read three times.
    quotas = saved(quotas.select(
        "source", "source_size", "target", F.col("quota").alias("_blocks"),
        F.ceil(F.sqrt("n_docs")).alias("_shards")))

    def sharded(rows: DataFrame, order: Column) -> DataFrame:
        shard = F.pmod(F.shiftrightunsigned(order, 20), F.col("_shards"))
        return (rows.alias("d").join(quotas.alias("q"), _same_source("d", "q"), "left")
                .select("d.*", "q.source_size", "q.target", "q._blocks", shard.alias("_shard")))

    shards = (
        sharded(small, F.col("_order")).groupBy("source", "_shard", "_blocks")
        .agg(F.sum("size").alias("_words"))
    )
    plan = apportion(shards, ["source"], "_words", "_blocks")
    quota = F.least(F.col("quota") * block_words, F.col("_words") * max_repeats)
    plan = plan.select("source", "_shard", F.when(F.col("_words") > 0, F.struct(
        F.floor(quota / F.col("_words")).alias("repeats"), (quota % F.col("_words")).alias("rest"))).alias("_plan"))
    line = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if whole:
        plan = _rounded(sharded(small, F.col("_order")), saved(plan), before)
    placed = sharded(sized.withColumn("_order", order), F.col("_order")).alias("d").join(
        plan.alias("p"), _same_source("d", "p") & (F.col("d._shard") == F.col("p._shard")), "left",
    ).select("d.*", "p._plan")
    return (
        placed
        .withColumn("repeats", F.coalesce(F.col("_plan.repeats"), F.lit(0)))
        .withColumn("part", F.greatest(F.lit(0), F.least(
            F.col("size"), F.coalesce(F.col("_plan.rest"), F.lit(0)) - before)).cast("long"))
        .withColumn("taken", F.col("repeats") * F.col("size") + F.col("part"))
        .drop("_order", "_blocks", "_shard", "_plan")
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for every time a document is taken, with the columns of ``docs``.

    Documents are taken whole or not at all.
    """

    def taken(packed: DataFrame) -> DataFrame:
        mixed = mix_sources(packed, whole=True, **options).where("taken > 0")
        times = F.col("repeats") + F.when(F.col("part") > 0, 1).otherwise(0)
        return mixed.withColumn("text", F.explode(F.array_repeat("text", times.cast("int"))))

    return keeping_columns(docs, ["doc_id", "text", "source"], taken)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the training mix.

    Sources weigh 1, 2, 3 in turn; none is repeated more than three times.
    """
    sizes = saved(documents(spark, tables_dir).select(
        "doc_id", "source", F.size(words_of(text_of())).cast("long").alias("size")))
    return mix_sources(sizes, size="size").select("doc_id", "size", "source_size", "target", "taken", "source")

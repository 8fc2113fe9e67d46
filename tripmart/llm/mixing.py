"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words. A document first enters the mix as many whole
times as its source's target certainly covers. The rest is a sample without replacement
with unequal chances: the longer a document, the likelier it is taken, and those whose chance
reaches 1 are certain. The others are ranked by their random odds divided by their
inclusion odds, and the first ones are taken until the source's target is reached.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import broadcast_within, free_name, read_table, stored

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
# A document of four times the words has this power of four times the chance.
LENGTH_POWER = 0.5
SEED = 20250301
# The sample's border is found by counting words per slice of the ranking, twice:
# each pass splits the slice that holds the border into this many.
SLICES = 1 << 12


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """source, source_size and target of each source, from rows (source, size).

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times all words. A target stops at ``max_copies`` times its source's
    size; what is over goes to the others by weight until no target is above. Every
    round of that is one small aggregate over the sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    sources = stored(totals.withColumn("place", F.row_number().over(order) - 1)
                     .select("source", "source_size", weight.cast("double").alias("weight")), "mix-sources")
    cap = F.col("source_size") * F.lit(float(max_copies))
    all_words = sources.agg(F.sum("source_size")).first()[0] or 0
    left, level = share * all_words, 0.0
    while True:
        full = cap <= F.col("weight") * level
        fixed, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (left - (fixed or 0.0)) / free if free else level
        if higher <= level:
            break
        level = higher
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def inclusion_rank(row_hash: Column, chance: Column) -> Column:
    """Pareto order: random odds over inclusion odds, mapped to [0, 1) without changing the
    order; NULL where the chance is 0."""
    u = (F.shiftrightunsigned(row_hash, 12) + 0.5) / F.lit(float(1 << 52))
    odds = u / (1 - u) * (1 - chance) / F.nullif(chance, F.lit(0.0))
    return odds / (1 + odds)


def borders(ranked: DataFrame) -> DataFrame:
    """Per source, from rows (key, rank, size, wanted), which ranks are taken: those under
    ``below`` and those up to ``border``.

    Words are summed per slice of the ranking and only the slice where the sum
    passes the wanted words is split further, so no task sees all documents of a
    source. In the last slice the border falls where the words come nearest.
    """
    by_source = Window.partitionBy("key").orderBy("slice")

    def crossing(rows: DataFrame, before: Column) -> DataFrame:
        """The slice in which the running words reach what is wanted."""
        sums = rows.groupBy("key", "slice").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"),
                                                before.alias("before"))
        running = sums.withColumn("upto", F.col("before") + F.sum("words").over(by_source))
        return (running.where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("words") < F.col("wanted")))
                .select("key", "slice", (F.col("upto") - F.col("words")).alias("before")))

    width = 1.0 / SLICES
    rows = ranked.withColumn("slice", F.floor(F.col("rank") / width))
    first = stored(crossing(rows, F.first(F.lit(0).cast("long"))), "mix-slices")
    inside = (rows.join(broadcast_within(first, 40), ["key", "slice"])
              .withColumn("slice", F.floor(F.col("rank") / (width * width))))
    second = stored(crossing(inside, F.first("before")), "mix-slices")
    last = inside.drop("before").join(broadcast_within(second, 40), ["key", "slice"])
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    near = last.select("key", "rank", (F.col("slice") * width * width).alias("below"),
                       F.abs(upto - F.col("wanted")).alias("miss"), (F.col("wanted") - F.col("before")).alias("miss_without"))
    best = near.groupBy("key").agg(F.min(F.struct("miss", "rank")).alias("best"), F.first("miss_without").alias("miss_without"),
                                   F.first("below").alias("below"))
    return best.select("key", "below", F.when(F.col("best.miss") <= F.col("miss_without"), F.col("best.rank"))
                       .otherwise(-1.0).alias("border"))


def length_class(size: Column) -> Column:
    """Documents share a chance with those of about their length: 0 words, 1, 2 to 3, 4 to 7 and so on."""
    return F.when(size > 0, F.floor(F.log2(size)) + 1).otherwise(0).cast("int")


def chances(draws: DataFrame, plan: DataFrame) -> DataFrame:
    """key, class, chance and wanted: the chance of one more copy per source and length class.

    Chances grow with length up to 1, at a level where the expected words are those that
    the source's whole copies leave open. ``wanted`` is what the uncertain classes are to bring.
    """
    pull = F.pow(F.lit(2.0), F.col("class") * LENGTH_POWER)
    classes = draws.groupBy("key", "class").agg(F.sum("size").cast("double").alias("words")).withColumn("pull", pull)
    # A source has one class per power of two, so these lists are short.
    lists = classes.groupBy("key").agg(F.collect_list(F.struct("class", "words", "pull")).alias("classes")).join(plan, "key")
    level = F.expr("""aggregate(sequence(1, size(classes)), 0D, (level, step) -> coalesce(
        (open - aggregate(classes, 0D, (a, c) -> a + if(level * c.pull >= 1, c.words, 0D)))
        / nullif(aggregate(classes, 0D, (a, c) -> a + if(level * c.pull >= 1, 0D, c.words * c.pull)), 0D), level))""")
    certain = F.expr("aggregate(classes, 0D, (a, c) -> a + if(level * c.pull >= 1, c.words, 0D))")
    levels = lists.withColumn("level", level).withColumn("wanted", F.col("open") - certain)
    return levels.select("key", "wanted", "level", F.explode("classes").alias("c")).select(
        "key", "c.class", F.least(F.lit(1.0), F.col("level") * F.col("c.pull")).alias("chance"), "wanted")


def copies(docs: DataFrame, seed: int = SEED, **how) -> DataFrame:
    """``docs`` with size, source_size, target, chance and copies: how often the mix takes each row.

    ``docs`` needs doc_id, text and source. Texts without words are never taken. The draw
    depends only on the seed, doc_id and text, so reruns agree and equal rows share their
    fate. ``chance`` is that of one copy more than the source's whole ones. Input columns
    named like an added one are replaced.
    """
    added = ("size", "source_size", "target", "chance", "copies")
    kept = [c for c in docs.columns if c.lower() not in added]
    key, draw, klass = (free_name(docs, name) for name in ("_source_key", "_draw", "_class"))
    # The key has a prefix so that a NULL source and an empty one stay apart.
    named = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("none"))
    sized = docs.select(*kept, word_count("text").alias("size"), named.alias(key),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias(draw)).withColumn(klass, length_class(F.col("size")))
    draws = stored(sized.select("source", F.col(key).alias("key"), "size", F.col(draw).alias("draw"), F.col(klass).alias("class")), "mix-draws")
    targets = source_targets(draws, **how).select(named.alias("key"), "source_size", "target")
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    plan = targets.withColumn("whole", whole).withColumn("open", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = stored(plan.join(chances(draws, plan.select("key", "open")), "key"), "mix-plan")
    uncertain = broadcast_within(plan.where("chance > 0 and chance < 1").select("key", "class", "chance", "wanted"), 100)
    ranked = (draws.where("size > 0").join(uncertain, ["key", "class"])
              .select("key", "size", "wanted", inclusion_rank(F.col("draw"), F.col("chance")).alias("rank")))
    limits = stored(plan.drop("wanted", "open").join(borders(ranked), "key", "left"), "mix-borders")
    limits = limits.withColumnsRenamed({"key": key, "class": klass})
    rank = inclusion_rank(F.col(draw), F.col("chance"))
    extra = F.when((F.col("chance") >= 1) | (rank < F.col("below")) | (rank <= F.col("border")), 1).otherwise(0)
    taken = F.when(F.col("size") > 0, F.col("whole") + extra).otherwise(0).cast("long")
    return (sized.join(broadcast_within(limits, 150), [key, klass])
            .select(*kept, "size", "source_size", "target", "chance", taken.alias("copies")))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    return copies(docs).select("doc_id", "size", "source_size", "target",
                               (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, max_copies: float = MAX_COPIES, **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    Second copies follow after all first ones, so that a document does not stand beside itself.
    """
    chosen = copies(docs, max_copies=max_copies, **how)
    number = free_name(docs, "_copies")
    chosen = chosen.select(F.col("copies").alias(number), *[F.col(f"`{c}`") for c in docs.columns if c in chosen.columns])
    passes = [chosen.where(F.col(number) >= k).drop(number) for k in range(1, math.ceil(max_copies) + 1)]
    return reduce(DataFrame.unionByName, passes)

"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words.

Each source gets a share of the mix by its weight, at most ``max_epochs`` times its own
size; what exceeds that is shared again among the others by weight.  The mix is counted
in blocks of ``block_words``.  Blocks go to sources, and then to the shards of a source,
by highest quotients: votes divided by 1, 3, 5, ...  Shards are drawn by a seeded hash, so each
selects its blocks alone: its documents stand in seeded order and the first blocks are
taken, all of them again for a second epoch.

A shard's choice is one small row (whole epochs, the hash at which the last one stops),
so applying the mix is a lookup, and a source that holds most rows is spread over all
shards.  The number of shards grows with the square root of the rows.

Defined results: a NULL or empty text has size 0 and is never drawn; a NULL source is a
source of its own, ranked last; repeated rows are drawn alike; an empty table gives an
empty mix.  Other columns pass through, and reruns agree."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmos.llm.frames import documents, text_or_empty, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
BLOCK_WORDS = 64
SEED = 7


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^ \t-\r]++")).cast("long")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` (source, source_size), one small row each, with the words the mix wants of it.

    Sources take ``weights`` in turn by name.  A source is full when its limit is below its
    weight's share; sorted by limit over weight, the full ones come first, and the level at
    which the rest is shared is the highest one met on the way."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    above = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy().orderBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
        .withColumn("level", (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(above), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("target", F.least("limit", F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def apportion(rows: DataFrame, votes: str, seats: Column, by: list[str], tie: list[Column]) -> DataFrame:
    """Add ``quota``: whole ``seats`` shared by ``votes`` within ``by``, each to the highest quotient
    votes / (2 * seats held + 1) left.

    With n holders, a divisor that shares out half a seat each too few gives everyone seats
    that are certain, and half a seat each too many names all that can still be won.  So about
    two quotients a holder are compared, however many seats there are."""
    group = Window.partitionBy(*by)
    half = F.count_if(F.col(votes) > 0).over(group) / 2
    per_seat = F.when(F.col(votes) > 0, F.col(votes) / F.sum(votes).over(group)).otherwise(0.0)
    share = lambda seats: (F.greatest(seats, F.lit(0.0)) * F.col("per_seat")).cast("double")
    # Half a seat more to either side than rounding asks for, against errors of the division.
    bounds = rows.withColumns({"seats": seats, "half": half, "per_seat": per_seat}).withColumns({
        "sure": F.greatest(F.floor(share(F.col("seats") - F.col("half")) - 0.5), F.lit(0)),
        "most": F.ceil(share(F.col("seats") + F.col("half")) + 0.5),
    })
    quotient = F.col(votes) / (2 * F.col("held") + 1)
    return (
        bounds.withColumn("left", F.col("seats") - F.sum("sure").over(group))
        .withColumn("held", F.explode(F.sequence("sure", "most")))
        .withColumn("turn", F.row_number().over(group.orderBy(quotient.desc(), *tie, "held")))
        .groupBy(*rows.columns)
        .agg((F.min("sure") + F.count_if((F.col("turn") <= F.col("left")) & (F.col(votes) > 0))).alias("quota"))
    )


def places(docs: DataFrame, seed: int = SEED) -> dict[str, Column]:
    """Columns of each row of ``docs``: its word count and its seeded place in the draw."""
    return {"size": word_count(), "place": F.xxhash64(F.lit(seed), "doc_id", text_or_empty("text"))}


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("place"), F.lit(shards))


def _same_cell() -> Column:
    return F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("number"))


def selections(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """What each (source, shard) of ``sizes`` (source, shard, size, place) gives to the mix.

    ``epochs`` counts its documents whole; in one more pass they are taken in order of place
    up to ``stop``, where only ``part`` words are."""
    cells = written(sizes.groupBy("source", "shard").agg(F.sum("size").alias("cell_size")), "mix-cells")
    wanted = targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, max_epochs)
    whole = Window.partitionBy().orderBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seats = F.round(F.sum("target").over(whole) / block_words)
    blocks = apportion(wanted, "target", seats, [], [F.col("source").isNull(), F.col("source")]).withColumnsRenamed({"source": "owner", "quota": "blocks"})
    held = cells.join(blocks, F.col("source").eqNullSafe(F.col("owner"))).drop("owner")
    quotas = apportion(held, "cell_size", F.col("blocks"), ["source"], [F.col("shard")]).select(
        F.col("source").alias("name"), F.col("shard").alias("number"), "source_size", "target", "cell_size",
        F.least(F.col("quota") * block_words, max_epochs * F.col("cell_size")).alias("draw"),
    )
    passed = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("place"))
    over = F.when(F.col("cell_size") > 0, F.col("draw") % F.col("cell_size"))
    part = F.floor((over - F.col("end") + F.col("size")) / F.col("copies"))
    return (
        sizes.groupBy("source", "shard", "place").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .withColumn("end", passed)
        .join(quotas, _same_cell())
        .groupBy("name", "number", "source_size", "target", "cell_size", "draw")
        .agg(F.min(F.when(F.col("end") > over, F.struct("place", part.alias("part")))).alias("stop"))
        .select(
            "name", "number", "source_size", "target",
            F.when(F.col("cell_size") > 0, F.floor(F.col("draw") / F.col("cell_size"))).otherwise(0).alias("epochs"),
            "stop.place", "stop.part",
        )
        .withColumnRenamed("place", "stop")
    )


def with_taken(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` (source, shard, size, place, ...) with ``taken``: the words the mix takes of each, repeats counted."""
    last = F.when(F.col("place") < F.col("stop"), F.col("size")).when(F.col("place") == F.col("stop"), F.col("part")).otherwise(0)
    return rows.join(chosen, _same_cell()).withColumn("taken", F.col("epochs") * F.col("size") + last)


def plan_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """(sizes, selections, shards) for ``docs``, ``sizes`` holding doc_id, source, size, place and shard."""
    sizes = written(docs.select("doc_id", "source", *[c.alias(n) for n, c in places(docs).items()]), "mix-sizes")
    shards = math.ceil(math.sqrt(sizes.count()) / 8) or 1
    sizes = sizes.withColumn("shard", _shard(shards))
    return sizes, written(selections(sizes), "mix-selections"), shards


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    sizes, chosen, _ = plan_mix(documents(spark, folder))
    return with_taken(sizes, chosen).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents, columns as they were: a row for every time a document is taken.

    A document at which a shard stops part-way is taken if at least half of it is."""
    _, chosen, shards = plan_mix(docs)
    rows = docs.select(F.struct("*").alias("row"), "source", *[c.alias(n) for n, c in places(docs).items()]).withColumn("shard", _shard(shards))
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return with_taken(rows, chosen).select("row", F.explode(F.array_repeat(F.lit(True), times))).select("row.*")

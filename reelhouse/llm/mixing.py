"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
NEWTON_STEPS = 60
BLOCK_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Per source its size, its target and its documents' rate.

    Sources in code-point order, null last, take `weights` in turn and share all
    words. No target exceeds MAX_COPIES times its source: what is above that is
    shared by weight among the others, which ends at one common level per weight.
    Capped sources are those with the smallest size per weight, so running sums
    in that order give the level.

    The rates solve the entropy-balancing problem: of all rates that meet the
    targets, those closest to 1 in word-weighted relative entropy. They are
    exp(lambda) per source, where lambda minimises size * exp(lambda) - target *
    lambda. That dual is convex, and Newton steps from 0 converge to its minimum.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * float(MAX_COPIES)
    weighed = per_source.withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # Levels rise up to the first source that keeps room, and fall after it.
    shared = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything)
    )
    target = F.least(cap, F.col("level") * F.col("weight"))
    newton = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        F.lit(0.0),
        lambda at, _: at + F.try_divide(F.col("target"), F.col("source_size") * F.exp(at)) - 1,
    )
    return shared.withColumn("target", F.coalesce(target, F.lit(0.0))).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.exp(newton)).otherwise(F.lit(1.0))
    ).drop("weight", "level")


def _round_block(rows: Column, rate: Column, id_type: str) -> Column:
    """Turn the rate into whole copies, from the largest document to the smallest.

    The words owed or overdrawn so far move on to the next document. A document that
    is larger than the others can offset leaves a remainder, which `_settled` spreads.
    """
    def step(state: Column, row: Column) -> Column:
        words = (row["size"] * row["rows"]).cast("double")
        owed = state["owed"] + words * rate
        copies = F.when(words > 0, F.greatest(F.lit(0), F.least(F.lit(MAX_COPIES), F.round(owed / words).cast("int")))).otherwise(1)
        return F.struct(
            (owed - words * copies).alias("owed"),
            F.concat(state["done"], F.array(F.struct(
                row["id"].alias("id"), row["size"].alias("size"), row["rows"].alias("rows"), copies.alias("copies")
            ))).alias("done"),
        )

    nothing = F.expr(f"struct(0D as owed, cast(array() as array<struct<id:{id_type},size:bigint,rows:bigint,copies:int>>) as done)")
    return F.aggregate(rows, nothing, step, lambda state: state["done"])


def _settle_block(documents: Column, share: Column) -> Column:
    """Change copies so that the block takes `share` more words, or less if negative, but never past it."""
    def step(state: Column, row: Column) -> Column:
        words = (row["size"] * row["rows"]).cast("double")
        room = F.greatest(-row["copies"], F.least(MAX_COPIES - row["copies"], F.try_divide(state["owed"], words)))
        more = F.when(words > 0, room.cast("int")).otherwise(0)
        return F.struct(
            (state["owed"] - words * more).alias("owed"),
            F.concat(state["done"], F.array(row.withField("copies", row["copies"] + more))).alias("done"),
        )

    return F.aggregate(documents, F.struct(share.alias("owed"), F.slice(documents, 1, 0).alias("done")), step, lambda state: state["done"])


def _settled(blocks: DataFrame) -> DataFrame:
    """Spread what the blocks of a source leave over, until it is below the source's mean document.

    The remainder is shared by as many blocks as it has mean documents, so that each
    share is large enough to change a copy. Blocks never go past their share, so the
    remainder only falls; it stays where no document can be added or left out.
    """
    taken = F.aggregate("documents", F.lit(0).cast("long"), lambda total, d: total + d["size"] * d["rows"] * d["copies"])
    mean = F.col("source_size") / F.col("source_rows")
    before = None
    while True:
        left = stored(
            blocks.groupBy("source", "source_size", "source_rows", "target").agg(F.sum(taken).alias("taken"), F.max("block").alias("last"))
            .withColumn("remainder", F.col("target") - F.col("taken")).where((F.col("source_size") > 0) & (F.abs("remainder") >= mean))
            .select(F.col("source").alias("_source"), "remainder",
                    F.least(F.col("last") + 1, F.floor(F.try_divide(F.abs("remainder"), mean))).alias("sharing"))
        )
        open_words = left.agg(F.sum(F.abs("remainder"))).first()[0]
        if not open_words or before is not None and open_words >= before:
            return blocks
        before = open_words
        share = F.when(F.col("block") < F.col("sharing"), F.col("remainder") / F.col("sharing"))
        blocks = stored(
            blocks.join(left, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("documents", F.when(share.isNull(), F.col("documents")).otherwise(_settle_block(F.col("documents"), share)))
            .select(*blocks.columns)
        )


def plan_copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per distinct (`id`, `source`, `size`), with `rows`, the number of
    documents that share it and are all taken `copies` times, and the source's
    `source_size` and `target`. Documents without words are taken once.

    Sources are cut into blocks of about a thousand documents by a hash of the id,
    so a source with a third of all rows is rounded by as many tasks as it needs. What
    blocks leave over is settled among the documents of all blocks.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ))
    targets = stored(source_targets(sizes, weights))
    unit = sizes.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
    id_type = docs.schema[id_col].dataType.simpleString()
    blocks = (
        unit.join(targets.withColumnRenamed("source", "_source"), unit["source"].eqNullSafe(F.col("_source")))
        .withColumn("block", F.pmod(F.xxhash64("id", "size"), F.ceil(F.col("source_rows") / BLOCK_ROWS)))
        .groupBy("source", "block", "source_size", "source_rows", "target", "rate")
        .agg(F.sort_array(F.collect_list(F.struct("size", "id", "rows")), asc=False).alias("documents"))
    )
    rounded = stored(blocks.withColumn("documents", _round_block(F.col("documents"), F.col("rate"), id_type)).drop("rate"))
    return _settled(rounded).select("source", "source_size", "target", F.explode("documents").alias("d")).select(
        "d.id", "source", "d.size", "d.rows", "d.copies", "source_size", "target"
    )


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`docs` with every row repeated as often as the mix takes it, none to three times."""
    plan = plan_copies(docs, weights, id_col, text_col, source_col).select(
        F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies")
    ).where("_copies > 0")
    matches = (
        docs[id_col].eqNullSafe(plan["_id"]) & docs[source_col].eqNullSafe(plan["_source"])
        & (word_count(docs[text_col]) == plan["_size"])
    )
    return docs.join(plan, matches).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(
        *[docs[c] for c in docs.columns]
    )

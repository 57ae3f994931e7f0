"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways to reach it, the
mix takes the document rates closest (in relative entropy) to taking every
document once, with each rate held between 0 and ``MOST`` copies. The dual of
that problem has one multiplier for each source: the odds of a document's rate
are tilted by the exponential of the multiplier times its size. Newton steps
find all multipliers at once from the number of documents of each size. Rates
are then rounded to whole copies, largest documents first, so that the smallest
documents make up for what rounding the large ones leaves over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
#: No document is taken more often, and no target exceeds its source so many times.
MOST = 3
#: Documents of one source and size that one task ranks.
RANKED = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """The target of each source: ``source_key, source_size, target``; ``sizes`` has ``source_key, source, size, n``.

    Sources by code point, null last, weigh 1, 2, 3, 1, 2, 3 and so on. Targets
    add up to all words. One that would exceed ``MOST`` times its source stops
    there and the others share the rest by weight. The windows run over one row
    for each source.
    """
    sources = sizes.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    weighed = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    full = MOST * F.col("source_size")
    everything = Window.partitionBy(F.lit(0))
    # In the order in which sources reach their limit as the common share rises.
    at = full / F.col("weight")
    before = Window.partitionBy(F.lit(0)).orderBy(at, "source_key").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    level = weighed.withColumn(
        "share",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), zero))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)),
    )
    # The first source that stays below its limit tells the share of all that do.
    below = F.when(full > F.col("share") * F.col("weight"), F.struct(at.alias("at"), "source_key", "share"))
    target = F.least(full.cast("double"), F.coalesce(F.min(below).over(everything)["share"] * F.col("weight"), full.cast("double")))
    return level.select("source_key", "source_size", target.alias("target"))


def solve_tilts(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """The multiplier of each source, ``source_key, tilt``, by Newton steps kept inside a shrinking bracket.

    Sources whose target is all that ``MOST`` copies give, or nothing, need none.
    """
    open_ = targets.where((F.col("target") > 0) & (F.col("target") < MOST * F.col("source_size")))
    documents = sizes.where("size > 0").groupBy("source_key").agg(F.sum("n").alias("documents"))
    state = saved(open_.join(documents, "source_key").select("source_key", "target", (F.col("source_size") / F.col("documents")).alias("mean"), F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(1.0).alias("off")))
    for _ in range(steps):
        x = F.col("size") / F.col("mean")
        rate = MOST / (1 + (MOST - 1) * F.exp(-F.col("tilt") * x))
        words = F.col("size") * F.col("n")
        sums = sizes.join(state, "source_key").groupBy("source_key", "target", "mean", "tilt", "low", "high").agg(
            F.sum(words * rate).alias("got"), F.sum(words * x * rate * (1 - rate / MOST)).alias("slope")
        )
        over = F.col("got") > F.col("target")
        moved = sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.greatest(F.lit(-4.0), F.least(F.lit(4.0), F.try_divide(F.col("got") - F.col("target"), F.col("slope"))))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        off = F.abs(F.col("got") / F.col("target") - 1)
        state = saved(moved.select("source_key", "target", "mean", F.when(off <= tolerance, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high", off.alias("off")))
        if not state.where(F.col("off") > tolerance).limit(1).count():
            break
    return state.select("source_key", "mean", "tilt")


def whole_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of each size of one source; what rounding leaves over passes to the next smaller size."""
    group = group.sort_values("size", ascending=False)
    left, copies = 0.0, []
    for size, n, rate in zip(group["size"], group["n"], group["rate"]):
        wanted = size * n * rate + left
        taken = int(np.clip(round(wanted / size), 0, MOST * n)) if size else int(n)
        left = wanted - taken * size
        copies.append(taken)
    return pd.DataFrame({"source_key": group["source_key"], "size": group["size"], "n": group["n"], "copies": copies})


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", key_column: str | None = None) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    A document's size is its number of words, 0 for a null text. A null source
    is a source of its own. Which of several equally long documents get one copy
    more depends on their ids alone; rows that share an id may differ in copies.
    ``key_column`` names a column that tells such rows apart; it is returned as ``key``.
    """
    key = [F.col(c).alias("key") for c in [key_column] if c]
    source = F.col(source_column).cast("string")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *key,
    )
    rows = saved(rows)
    sizes = saved(rows.groupBy("source_key", "source", "size").agg(F.count("*").alias("n")))
    targets = saved(source_targets(sizes))
    tilts = solve_tilts(sizes, targets)
    tilted = MOST / (1 + (MOST - 1) * F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    rates = sizes.join(targets, "source_key").join(tilts, "source_key", "left").select("source_key", "size", "n", F.coalesce(tilted, F.when(F.col("target") > 0, F.lit(float(MOST))).otherwise(0.0)).alias("rate"))
    # One row for each size that a source has, however many documents share it.
    copies = rates.groupBy("source_key").applyInPandas(whole_copies, "source_key string, size long, n long, copies long")
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / RANKED))
    ranked = rows.join(saved(copies), ["source_key", "size"]).withColumn("part", part)
    parts = ranked.where(F.col("n") > RANKED).groupBy("source_key", "size", "part").agg(F.count("*").alias("rows"))
    earlier = parts.select("source_key", "size", "part", F.sum("rows").over(Window.partitionBy("source_key", "size").orderBy("part")).alias("up_to"), "rows")
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", *["key"] * len(key))) + F.coalesce(F.col("up_to") - F.col("rows"), F.lit(0))
    own = F.floor(F.col("copies") / F.col("n")) + (rank <= F.col("copies") % F.col("n")).cast("long")
    return (
        ranked.join(earlier, ["source_key", "size", "part"], "left")
        .withColumn("own", own)
        .join(targets, "source_key")
        .select("doc_id", "size", "source_size", "target", F.col("own").alias("copies"), (F.col("own") * F.col("size")).alias("taken"), *["key"] * len(key))
    )

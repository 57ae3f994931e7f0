"""Finding near-equal vectors through the order of their nearest pivots.

A fixed sample of the vectors serves as pivots. Each vector is described by its
nearest pivots, and an inverted list per label and pivot holds the vectors that
have it among them. Vectors that share enough pivots are compared exactly.
Equal vectors are one entry with a count, so many copies cost no more than one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import connected_components, in_blocks, saved
from txwatch.llm.kd_search import usable

#: Pivots: the vectors with the lowest hashes of their ids, four times the root of their number, within these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 2048
#: Pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST = 8
SHARED = 2
#: Entries of one list that a task compares.
TOGETHER = 8_192


def compare(labels: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """One block of a list: for each entry how many vectors it links with, and a linked entry that leads to its group.

    Every two entries meet in the lists of all pivots that they share; the one
    with the lowest number counts them. Entries of a block of two parts are
    compared across the parts only.
    """
    own = labels.sort_values("entry", ignore_index=True)
    vectors = np.stack([np.frombuffer(v, "<f8") for v in own["vector"]])
    pivots = np.stack(own["pivots"])
    here, crossed = own["pivot"][0], own["low"][0] != own["high"][0]
    names, inverse = np.unique(pivots, return_inverse=True)
    has = np.zeros((len(own), len(names)), np.float32)
    has[np.arange(len(own))[:, None], inverse.reshape(pivots.shape)] = 1
    lower = has[:, names < here]
    part, copies = own["part"].to_numpy(), own["copies"].to_numpy()
    linked, group = np.zeros(len(own), np.int64), np.arange(len(own))
    pairs = []
    for begin in range(0, len(own), 512):
        rows = slice(begin, begin + 512)
        near = (vectors[rows] @ vectors.T >= threshold) & (has[rows] @ has.T >= SHARED)
        near[np.arange(near.shape[0]), np.arange(begin, begin + near.shape[0])] = False
        if crossed:
            near &= part[rows, None] != part[None]
        linked[rows] = (near & (lower[rows] @ lower.T == 0)) @ copies
        pairs.append(np.packbits(near, axis=1))
    while True:
        before = group.copy()
        for n, packed in enumerate(pairs):
            near = np.unpackbits(packed, axis=1, count=len(own)).astype(bool)
            rows = slice(n * 512, n * 512 + len(near))
            group[rows] = np.minimum(group[rows], np.where(near, group[None], len(own)).min(1))
        if (group == before).all():
            break
    entry = own["entry"].to_numpy()
    return pd.DataFrame({"entry": entry, "linked": linked, "leads_to": entry[group]})


def near_duplicates(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Groups of vectors with one label and a cosine of ``threshold`` or more: ``vec_id, n_links, component_id, kept``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing; nor
    do rows without a label or an id. Rows that share an id are vectors of their own, but
    one of them names them all. Vectors of different lengths don't link.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    takes_part = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    valid = rows.where(F.coalesce(takes_part, F.lit(False))).withColumn("label", F.concat_ws(":", F.size("embedding").cast("string"), "label"))
    n = valid.count()
    most = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, 4 * n**0.5)))
    sample = [np.array(r.embedding, np.float64) for r in valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).collect()]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots: dict[int, np.ndarray] = {}
        for p in sample:
            pivots.setdefault(len(p), []).append(p / np.linalg.norm(p))
        for batch in batches:
            out = []
            for vec_id, label, values in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), batch["embedding"]):
                vector = np.array(values.as_py(), np.float64) + 0.0
                out.append((vec_id, label, vector))
            units = [v / np.abs(v).max() for _, _, v in out]
            units = [u / np.linalg.norm(u) for u in units]
            nearest = []
            for size in {len(u) for u in units}:
                own = [i for i, u in enumerate(units) if len(u) == size]
                # Vectors of a rare length share all of their pivots, so each two are compared.
                known = np.stack([*pivots.get(size, []), *np.zeros((SHARED, size))][: max(SHARED, len(pivots.get(size, [])))])
                order = np.argsort(-(np.stack([units[i] for i in own]) @ known.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                nearest += zip(own, order)
            nearest = [o for _, o in sorted(nearest, key=lambda x: x[0])]
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], batch["label"],
                pa.array([hashlib.blake2b(f"{label}\0".encode() + v.tobytes(), digest_size=16).digest() for _, label, v in out], pa.binary()),
                pa.array([u.tobytes() for u in units], pa.binary()), pa.array(nearest, pa.list_(pa.int32())),
            ], names=["vec_id", "label", "digest", "vector", "pivots"])

    described = saved(valid.mapInArrow(describe, "vec_id long, label string, digest binary, vector binary, pivots array<int>"))
    entries = saved(described.groupBy("digest").agg(F.min("vec_id").alias("entry"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"), F.first("pivots").alias("pivots")))
    lists = in_blocks(entries.withColumn("pivot", F.explode("pivots")), ["label", "pivot"], "entry", TOGETHER)
    compared = saved(lists.groupBy("label", "pivot", "low", "high").applyInPandas(lambda block: compare(block, threshold), "entry long, linked long, leads_to long"))
    links = compared.groupBy("entry").agg(F.sum("linked").alias("linked"))
    groups = connected_components(compared.select(F.col("entry").alias("a"), F.col("leads_to").alias("b")))
    found = (
        entries.join(links, "entry", "left")
        .join(groups, entries.entry == groups.id, "left")
        .select("digest", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "entry").alias("component_id"))
    )
    grouped = described.select("vec_id", "digest").join(found, "digest").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(takes_part, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

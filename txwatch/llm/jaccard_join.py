"""Grouping documents whose word shingles overlap, by T-occurrence search.

Two documents link when the Jaccard similarity of their 5-word shingles reaches
a percentage. Documents with equal sets are one class and are compared once.
Classes meet where they share one of their first shingles in hash order. There,
an inverted index lists the classes of each shingle. A search merges the short
lists and counts, then looks up the few that can still reach the required
overlap in the long lists (DivideSkip). Every link is counted once, where its
classes share their lowest shingle; only those that join groups are sent on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import connected_components, in_blocks, runs, saved, slices
from txwatch.llm.shingles import Shingler

PERCENT = 80
#: Shingles by which a class looks for others. Sets of fewer than ``5 * ROUTES`` shingles lose no link. For larger ones,
#: all of these must be missing from the other set, which at a similarity of 0.8 happens less than once in a billion pairs.
ROUTES = 13
#: Lists longer than this may be probed, not merged.
PROBED = 256
#: Classes that one task compares.
TOGETHER = 8_192


class Lists:
    """The inverted lists of some sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self.tokens, begins = np.unique(tokens[order], return_index=True)
        self.begins = np.append(begins, len(tokens))

    def search(self, own: np.ndarray, least: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets of the mask ``asked`` that share ``least`` or more tokens with ``own``, and how many they share."""
        at = np.searchsorted(self.tokens, own)
        begins, ends = self.begins[at], self.begins[at + 1]
        order = np.argsort(ends - begins, kind="stable")
        # What a set shares may be missing from the longest lists, so these are only probed for sets that the others bring up.
        long_ = min(int(least / (1 + 0.1 * np.log2(len(self.sizes)))), int((ends - begins > PROBED).sum()), least - 1)
        short, probed = order[: len(own) - long_], order[len(own) - long_ :]
        merged = np.concatenate([self.owners[begins[i] : ends[i]] for i in short])
        counts = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero((counts >= least - long_) & asked)
        shared = counts[found]
        for n, i in enumerate(probed):
            if not len(found):
                break
            owners = self.owners[begins[i] : ends[i]]
            place = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            shared = shared + (owners[place] == found)
            keep = shared >= least - (long_ - n - 1)
            if not keep.all():
                found, shared = found[keep], shared[keep]
        return found, shared


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT, route: int = 0, sides: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with the earlier ones that it links with, if any.

    Sets that share a token below ``route`` are left out, as they meet at that
    token too. With ``sides``, only sets of different sides are compared.
    """
    if len(sets) == 2:
        shared = np.intersect1d(*sets, assume_unique=True)
        apart = sides is None or sides[0] != sides[1]
        if apart and len(shared) and shared[0] >= route and 100 * len(shared) >= percent * (len(sets[0]) + len(sets[1]) - len(shared)):
            yield 1, np.array([0])
        return
    lists = Lists(sets)
    for i, own in enumerate(sets):
        size = len(own)
        asked = (100 * lists.sizes >= percent * size) & (100 * size >= percent * lists.sizes)
        asked[i:] = False
        if sides is not None:
            asked &= sides != sides[i]
        for at in np.searchsorted(lists.tokens, own[: np.searchsorted(own, route)]):
            asked[lists.owners[lists.begins[at] : lists.begins[at + 1]]] = False
        if not asked.any():
            continue
        found, shared = lists.search(own, max(1, -(-percent * size // 100)), asked)
        linked = found[100 * shared >= percent * (size + lists.sizes[found] - shared)]
        if len(linked):
            yield i, linked


def links(sets: list[np.ndarray], percent: int = PERCENT, route: int = 0, sides: np.ndarray | None = None, copies: np.ndarray | None = None, counts: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links that join all sets that are joined by any chain of the links among ``sets``.

    All links are found; ``counts`` gets, for each set, the ``copies`` of the sets that it links with.
    """
    group = np.arange(len(sets))
    for i, linked in linked_sets(sets, percent, route, sides):
        if counts is not None:
            counts[i] += copies[linked].sum()
            counts[linked] += copies[i]
        # One link is enough for each group that this set joins.
        joined = np.unique(group[linked])
        joined = joined[joined != group[i]]
        for j in joined.tolist():
            yield i, j
        if len(joined):
            group[np.isin(group, joined)] = group[i]


def signatures(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, n_shingles, digest`` of the set, and the first shingles in hash order as ``routes``."""
    fields = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("routes", pa.list_(pa.int64()))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            names, texts = batch["doc_id"], batch["text"].to_pylist()
            for begin, end in slices(texts, 1 << 19):
                sets = shingler.sets(texts[begin:end])
                yield pa.RecordBatch.from_arrays([
                    names.slice(begin, end - begin),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[: min(ROUTES, len(s) - -(-PERCENT * len(s) // 100) + 1)].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], schema=pa.schema(fields))

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, routes array<long>")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id, n_links``.

    ``component_id`` is the smallest id that links reach, ``n_links`` the number of documents linked with this one.
    A null text is an empty one; it and texts without words link with nothing.
    Rows without an id are kept; they join the group of equal texts but link
    nothing. Rows that share an id are grouped one by one, each by its own text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signed = saved(signatures(rows))
    classes = signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("class"), F.first("routes").alias("routes"), F.count("*").alias("copies"))
    routed = saved(in_blocks(classes.select("class", "digest", "copies", F.explode("routes").alias("route")), ["route"], "digest", TOGETHER))
    side = F.when(F.col("low") == F.col("high"), 0).when(F.col("part") == F.col("low"), 1).otherwise(2)
    block = F.struct(F.xxhash64("route", "low", "high").alias("block"), "route", side.alias("side"))
    meeting = routed.groupBy("digest", "copies", F.col("class").alias("doc_id")).agg(F.collect_set(block).alias("blocks"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin, end in slices(texts, 1 << 19):
                sets = shingler.sets(texts[begin:end])
                # Rows that share an id may have other texts than the class that the id names.
                own = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() == d for s, d in zip(sets, batch["digest"].slice(begin, end - begin).to_pylist())], pa.bool_())
                # Half of each hash is enough to count what two sets share.
                members = pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets], pa.binary())
                columns = [batch[c].slice(begin, end - begin) for c in ("doc_id", "digest", "copies", "blocks")]
                yield pa.RecordBatch.from_arrays([*columns, members], names=["class", "digest", "copies", "blocks", "members"]).filter(own)

    fields = [("a", pa.int64()), ("b", pa.int64()), ("digest", pa.binary()), ("linked", pa.int64())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for block in runs(batches, "block"):
            digests = block["digest"].to_pylist()
            if len(set(digests)) < len(digests):
                block = block.take(list({d: i for i, d in enumerate(digests)}.values()))
                digests = block["digest"].to_pylist()
            if len(digests) < 2:
                continue
            names, sides, copies = block["class"].to_pylist(), block["side"].to_numpy(), block["copies"].to_numpy()
            route = (block["route"][0].as_py() % 2**64) >> 32
            counts = np.zeros(len(names), np.int64)
            sets = [np.frombuffer(m.as_buffer(), np.uint32) for m in block["members"]]
            rows += [(names[i], names[j], None, 0) for i, j in links(sets, PERCENT, route, sides if sides[0] else None, copies, counts)]
            rows += [(None, None, digests[i], int(counts[i])) for i in np.flatnonzero(counts)]
            if len(rows) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], schema=pa.schema(fields))
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], schema=pa.schema(fields))

    sets = rows.join(meeting, "doc_id").mapInArrow(send, "class long, digest binary, copies long, blocks array<struct<block:long,route:long,side:int>>, members binary")
    blocks = sets.select("class", "digest", "copies", "members", F.explode("blocks").alias("at")).select("class", "digest", "copies", "members", "at.*")
    found = saved(blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long, digest binary, linked long"))
    groups = connected_components(found.where("digest is null").select("a", "b"))
    linked = found.where("digest is not null").groupBy("digest").agg(F.sum("linked").alias("linked"))
    known = classes.select("digest", "class", "copies").join(linked, "digest", "left")
    n_links = F.when(F.col("doc_id").isNotNull(), F.coalesce("linked", F.lit(0)) + F.col("copies") - 1)
    return (
        signed.join(known, "digest", "left")
        .join(groups, F.col("class") == groups.id, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"), F.coalesce(n_links, F.lit(0)).cast("long").alias("n_links"))
    )

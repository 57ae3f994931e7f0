"""Small helpers that several operations share."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.sources.sinks import run_dir, shared_dir


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package even where it is not installed; done once for each Spark context."""
    context = spark.sparkContext
    if getattr(context, "_txwatch_shipped", False):
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="txwatch-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(package.rglob("*.py")):
            z.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._txwatch_shipped = True


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame) -> DataFrame:
    """Write a derived table to the shared checkpoint folder and read it from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_keys(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """``docs`` with a key for each row, the same whenever the rows are read again, also where ids are null or repeat.

    The key is a 64-bit hash of the row's file and its place there. Rows that do not come
    straight from Parquet files are written to the shared folder first.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(name)
    try:
        return docs.select("*", place)
    except AnalysisException:
        path = run_dir(docs.sparkSession, "rows")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path).select("*", place)


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file of ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: list, most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``most`` characters each (one text at least)."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


_kept: dict[str, tuple] = {}


def kept(kind: str, key: str, make: Callable[[], object]):
    """What ``make`` gives, kept in this Python worker for later tasks that ask for the same ``key``; one for each kind."""
    if kind not in _kept or _kept[kind][0] != key:
        _kept[kind] = key, make()
    return _kept[kind][1]


class PartCache:
    """The packed ids of text parts met so far, kept within a fixed number of bytes.

    ``split`` gives the pieces of a part, which are encoded apart; splitting a
    piece again must give that piece alone. ``encode`` gets the pieces that are
    not known yet and returns their ids as bytes. When the cache is full, only
    the parts that were met again since it was last full stay, and those of the
    current texts: most distinct parts of a corpus occur once.
    """

    #: What an entry takes beside its characters and ids, in bytes.
    ENTRY = 180

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[bytes]], most: int = 64 << 20):
        self.split, self.encode, self.most, self.known, self.again, self.size = split, encode, most, {}, set(), 0

    def _add(self, entries: list[tuple[str, bytes]]) -> None:
        self.known.update(entries)
        self.size += sum(len(p) + len(ids) for p, ids in entries) + self.ENTRY * len(entries)

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its parts."""
        parts = set().union(*texts)
        if self.size > self.most:
            held, again, self.known, self.again, self.size = self.known, self.again, {}, set(), 0
            self._add([(p, held[p]) for p in again.union(parts) if p in held])
        known = self.known
        new = {p: self.split(p) for p in parts.difference(known)}
        self.again |= parts.difference(new)
        pieces = list(set().union(*new.values()).difference(known))
        self._add(list(zip(pieces, self.encode(pieces))))
        get = known.__getitem__
        self._add([(p, b"".join(map(get, own))) for p, own in new.items() if p not in known])
        return [b"".join(map(get, t)) for t in texts]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Ids that are their own smallest are
    left out. Each pass hangs every id's larger neighbours, then its smaller
    ones, under the smallest neighbour; links never outnumber the input's, and
    the passes grow with the logarithm of the longest chain.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(inner.union(lowest.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = now


def in_blocks(rows: DataFrame, keys: list[str], id_column: str, most: int) -> DataFrame:
    """Deal the rows of each key to blocks so that every two rows of a key meet in one of them.

    Keys of a single row are dropped. A key of up to ``most`` rows is one block,
    ``low = high = 0``. A larger one is cut into parts of about that size, and each two
    parts make a block, so no task gets a group that grows with the data.
    """
    members = rows.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / most).cast("int")
    dealt = rows.join(members, keys).withColumn("part", F.pmod(F.xxhash64(id_column), parts).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return paired.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("members", "other")


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[key].to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for begin, end in zip(starts, starts[1:]):
            if held and begin == 0 and held[0][key][0].as_py() != values[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            if end < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)

"""Removing text that an earlier document has, down to the byte, with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Finding those strings takes four steps.

1. Every such string is named by the smallest hash among its ``GRAM``-byte
   parts. Neighbouring strings mostly share it, so each document falls into short
   stretches of string starts with one name, and equal strings have equal names.
2. Stretches meet by name. If two have the same bytes, the one in the later
   document is repeated as a whole. A name whose stretches differ is the edge of
   a repeated passage or a near copy; the earliest document of each different
   stretch has to be looked at more closely.
3. The bytes of those stretches are sorted by name into shards, and each shard
   gets a suffix array, built by difference cover. Equal strings are neighbours
   in it, so comparing each suffix with the next one finds them.
4. Each document loses the bytes that its repeated strings cover.

Texts travel twice, to what is said of them; those that go to one part travel compressed together.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import runs, saved, shuffle_partitions, slices
from txwatch.llm.shingles import _BASE, _INVERSE, _powers, mixed
from txwatch.llm.suffix_array import suffix_array

LENGTH = 50
GRAM = 16
#: String starts in one stretch at most, so that their number fits a byte.
STRETCH = 200
#: Stretches in doubt under one name beyond which their strings are compared one by one, dealt by their own hashes.
HOT = 100_000
#: Bytes of stretches that one suffix array takes, unless a single name has more.
ARRAY = 1 << 20
NO_ID = -(2**63)

#: Stretches or texts on their way: ``part`` is where a row goes, ``origin`` the shard of its names, ``kind`` what it says.
ROW = "part int, kind int, origin int, names binary, digests binary, docs binary, starts binary, spans binary, texts binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("origin", pa.int32()), *[(c, pa.binary()) for c in ("names", "digests", "docs", "starts", "spans")], ("texts", pa.binary())])
REPEATED, DOUBTFUL, STRETCHES, TEXT = range(4)
_DTYPES = {"names": "<u4", "digests": "<u8", "docs": "<i8", "starts": "<u4", "spans": "u1"}


def _rows(part: np.ndarray, kind: int, origin: int, **columns: np.ndarray) -> Iterator[dict]:
    """One row for each part, with its share of every column packed."""
    order = np.argsort(part, kind="stable")
    parts, begins = np.unique(part[order], return_index=True)
    columns = {k: v[order].astype(_DTYPES[k]) for k, v in columns.items()}
    for p, begin, end in zip(parts.tolist(), begins, [*begins[1:], len(part)]):
        yield {"part": p, "kind": kind, "origin": origin, **{k: v[begin:end].tobytes() for k, v in columns.items()}}


def _column(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), _DTYPES[name])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def _part(docs: np.ndarray, parts: int) -> np.ndarray:
    """Where what concerns a document meets its text."""
    ids = docs.astype(np.int64)
    return (ids ^ (ids.view(np.uint64) >> np.uint64(9)).view(np.int64)) % parts


def _bundles(docs: np.ndarray, texts: list[bytes], parts: int) -> Iterator[dict]:
    """The texts that go to one part in one compressed row, with their documents and where each text ends."""
    compressor, part = zstandard.ZstdCompressor(), _part(docs, parts)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        together = [texts[i] for i in own.tolist()]
        ends = np.cumsum([len(t) for t in together]).astype(_DTYPES["digests"])
        yield {"part": int(part[own[0]]), "kind": TEXT, "origin": 0, "docs": docs[own].astype(_DTYPES["docs"]).tobytes(), "digests": ends.tobytes(), "texts": compressor.compress(b"".join(together))}


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; the last seven positions have none."""
    return np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1)).copy().view("<u8").ravel()


class Stretcher:
    """Cuts texts into stretches; keeps the tables that hashing needs."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def cut(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """For each stretch the text's number, first start, number of starts, name, and digest of its bytes."""
        data = np.frombuffer(b"".join([*texts, b"\0" * LENGTH]), np.uint8)
        if len(data) + 1 > len(self.up):
            self.up, self.down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        ends = np.cumsum([len(t) for t in texts])
        eights = _eights(data)
        grams = mixed(eights[:-8] ^ (eights[8:] * np.uint64(_BASE)))
        least, width, wanted = grams, 1, LENGTH - GRAM + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])[: ends[-1]]
        owner = np.repeat(np.arange(len(texts)), [max(0, len(t) - LENGTH + 1) for t in texts])
        begins = ends - [len(t) for t in texts]
        counts = np.array([max(0, len(t) - LENGTH + 1) for t in texts])
        at = np.arange(len(owner)) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
        if not len(at):
            none = np.empty(0, np.int64)
            return none, none, none, none.view(np.uint64), none.view(np.uint64)
        name = least[at]
        first = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])]))
        spans = np.diff(np.append(first, len(at)))
        if spans.max() > STRETCH:
            pieces = -(-spans // STRETCH)
            inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.repeat(first, pieces) + inner * STRETCH
            spans = np.diff(np.append(first, len(at)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])])
        low = at[first]
        high = low + spans + LENGTH - 1
        digest = mixed((sums[high] - sums[low]) * self.down[low] + spans.astype(np.uint64))
        return owner[first], low - begins[owner[first]], spans, name[first], digest


def _firsts(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document among the rows with its key."""
    order = np.argsort(keys)
    begins = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], begins), np.diff(np.append(begins, len(keys))))
    return out


def repeated_starts(docs: np.ndarray, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of strings that a piece of a smaller document has too: numbers of pieces and positions in them."""
    data = np.frombuffer(b"".join([*pieces, b"\0" * LENGTH]), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), lengths)
    begins = np.cumsum(lengths) - lengths
    order = suffix_array(data[: len(piece)].astype(np.int64) + 1)
    order = order[order - begins[piece[order]] <= lengths[piece[order]] - LENGTH]
    eights = _eights(data)
    same = np.ones(max(0, len(order) - 1), bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        ahead = eights[order + k]
        same &= ahead[1:] == ahead[:-1]
    groups = np.concatenate([[True], ~same])
    begin = np.flatnonzero(groups)
    least = np.repeat(np.minimum.reduceat(docs[piece[order]], begin), np.diff(np.append(begin, len(order))))
    again = order[docs[piece[order]] > least]
    yield piece[again], again - begins[piece[again]]


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False) -> DataFrame:
    """Each document's bytes, removed bytes and removed runs, and the SHA-256 of what stays.

    Columns: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, and with
    ``with_text`` the bytes that stay as ``kept``. A null text is an empty one. A row
    without an id comes before all others. Rows with the same id don't count as
    repeats of each other, and lose the same positions.
    """
    parts = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretcher = Stretcher()
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].to_pylist()
            found = []
            for begin, end in slices(texts, 1 << 20):
                owner, *rest = stretcher.cut([t.encode() for t in texts[begin:end]])
                found.append((ids[begin + owner], *rest))
            if not found:
                continue
            doc, start, span, name, digest = map(np.concatenate, zip(*found))
            # What repeats within the batch is settled here, so a passage that many documents share is sent on once.
            later = doc > _firsts(digest, doc) if len(doc) else np.empty(0, bool)
            out = list(_rows(_part(doc[later], parts), REPEATED, 0, docs=doc[later], starts=start[later], spans=span[later]))
            doc, start, span, name, digest = (x[~later] for x in (doc, start, span, name, digest))
            shard = (name % np.uint64(parts)).astype(np.int32)
            out += _rows(shard, STRETCHES, 0, names=name >> np.uint64(32), digests=digest, docs=doc, starts=start, spans=span)
            yield _batch(out)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs(batches, "part"):
            kinds = shard["kind"].to_numpy()
            settled = shard.filter(pa.array(kinds == REPEATED))
            for batch in settled.to_batches():
                yield batch
            open_ = shard.filter(pa.array(kinds == STRETCHES))
            if not open_.num_rows:
                continue
            doc, start, span, name, digest = (_column(open_, c) for c in ("docs", "starts", "spans", "names", "digests"))
            later = doc > _firsts(digest, doc)
            out = list(_rows(_part(doc[later], parts), REPEATED, 0, docs=doc[later], starts=start[later], spans=span[later]))
            # A name is in doubt if it has different stretches.
            order = np.argsort(name)
            begins = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
            sizes = np.diff(np.append(begins, len(name)))
            differ = np.minimum.reduceat(digest[order], begins) != np.maximum.reduceat(digest[order], begins)
            doubt = np.empty(len(name), bool)
            doubt[order] = np.repeat(differ, sizes)
            doubt &= ~later
            hot = np.empty(len(name), bool)
            hot[order] = np.repeat(np.add.reduceat(doubt[order].astype(np.int64), begins) > HOT, sizes)
            for rows_, origin in ((doubt & ~hot, shard["part"][0].as_py()), (doubt & hot, -1)):
                out += _rows(_part(doc[rows_], parts), DOUBTFUL, origin, names=name[rows_], docs=doc[rows_], starts=start[rows_], spans=span[rows_])
            yield _batch(out)

    def told(batches: Iterator[pa.RecordBatch], kind: int) -> Iterator[tuple[int, bytes, list[tuple[np.ndarray, ...]]]]:
        """Each document with what the rows of one kind, which come before the texts of their part, say of it."""
        part, held, marks, expander = None, [], None, zstandard.ZstdDecompressor()
        for batch in batches:
            for r in batch.to_pylist():
                if r["part"] != part:
                    part, held, marks = r["part"], [], None
                if r["kind"] != TEXT:
                    if r["kind"] == kind:
                        n = len(r["docs"]) // 8
                        held.append((*(np.frombuffer(r[c], _DTYPES[c]) for c in ("docs", "starts", "spans")), np.frombuffer(r["names"] or bytes(4 * n), "<u4"), np.full(n, r["origin"])))
                    continue
                if marks is None:
                    marks = [np.concatenate(c) for c in zip(*held)] if held else [np.empty(0, np.int64)] * 5
                    order = np.argsort(marks[0], kind="stable")
                    marks, held = [m[order] for m in marks], []
                ids, ends = np.frombuffer(r["docs"], _DTYPES["docs"]), np.frombuffer(r["digests"], _DTYPES["digests"]).tolist()
                texts = expander.decompress(r["texts"])
                begins, stops = np.searchsorted(marks[0], ids).tolist(), np.searchsorted(marks[0], ids, side="right").tolist()
                for doc_id, low, high, begin, end in zip(ids.tolist(), [0, *ends], ends, begins, stops):
                    yield doc_id, texts[low:high], [m[begin:end] for m in marks[1:]]

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of doubtful stretches, sent to the shard of their names."""
        docs_, starts, names, shards, pieces, held = [], [], [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (shards, names, docs_, starts)] + [pa.array(pieces, pa.binary())], names=["shard", "name", "doc_id", "start", "piece"])

        for doc_id, text, (start, span, name, origin) in told(batches, DOUBTFUL):
            if len(start):
                if (hot := origin < 0).any():
                    single = np.concatenate([np.arange(s, s + n) for s, n in zip(start[hot].tolist(), span[hot].tolist())])
                    own = np.array([zlib.crc32(text[s : s + LENGTH]) for s in single.tolist()])
                    start, span = np.concatenate([start[~hot], single]), np.concatenate([span[~hot], np.ones(len(single), np.int64)])
                    name, origin = np.concatenate([name[~hot], own]), np.concatenate([origin[~hot], own % parts])
                pieces += [text[s : s + n + LENGTH - 1] for s, n in zip(start.tolist(), span.tolist())]
                docs_.append(np.full(len(start), doc_id))
                starts.append(start.astype(np.int64))
                names.append(name.astype(np.int64))
                shards.append(origin.astype(np.int32))
                held += len(start)
                if held > 50_000:
                    yield close()
                    docs_, starts, names, shards, pieces, held = [], [], [], [], [], 0
        if held:
            yield close()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix arrays over the pieces of whole names; a shard's pieces come sorted by name."""

        def settle(tables: list[pa.Table]) -> pa.RecordBatch:
            table = pa.concat_tables(tables)
            doc, start, pieces = table["doc_id"].to_numpy(), table["start"].to_numpy(), table["piece"].to_pylist()
            out = []
            for piece, at in repeated_starts(doc, pieces):
                out += _rows(_part(doc[piece], parts), REPEATED, 0, docs=doc[piece], starts=start[piece] + at, spans=np.ones(len(piece)))
            return _batch(out)

        held, size = [], 0
        for own in runs(batches, "name"):
            if own.num_rows == 1:
                continue
            held.append(own)
            size += own["piece"].nbytes
            if size > ARRAY:
                yield settle(held)
                held, size = [], 0
        if held:
            yield settle(held)

    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())] + [("kept", pa.binary())] * with_text

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for doc_id, text, (start, span, _, _) in told(batches, REPEATED):
            kept, removed, gaps = text, 0, 0
            if len(start):
                edge = np.zeros(len(text) + 1, np.int64)
                inside = start < len(text)
                np.add.at(edge, start[inside], 1)
                np.add.at(edge, np.minimum(start[inside].astype(np.int64) + span[inside] + LENGTH - 1, len(text)), -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                removed, gaps = int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"doc_id": None if doc_id == NO_ID else doc_id, "n_bytes": len(text), "n_removed": removed, "n_spans": gaps, "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            if len(out) >= 2000:
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(fields))
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(fields))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(list(_bundles(batch["doc_id"].to_numpy(), [t.encode() for t in batch["text"].to_pylist()], parts)))

    def beside_texts(marks: DataFrame) -> DataFrame:
        """Marks and texts of the same documents in the same partition, marks first."""
        texts = rows.mapInArrow(bundle, ROW)
        return marks.unionByName(texts).repartition(parts, "part").sortWithinPartitions("part", "kind")

    met = saved(rows.mapInArrow(cut, ROW).repartition(parts, "part").sortWithinPartitions("part").mapInArrow(meet, ROW))
    shown = beside_texts(met.where(F.col("kind") == DOUBTFUL)).mapInArrow(show, "shard int, name long, doc_id long, start long, piece binary")
    sorted_ = shown.repartition(parts, "shard").sortWithinPartitions("shard", "name").mapInArrow(sort, ROW)
    marks = met.where(F.col("kind") == REPEATED).unionByName(sorted_)
    return beside_texts(marks).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)

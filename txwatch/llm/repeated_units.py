"""Removing sentences and lines that an earlier document, or the same one, has had before.

Texts are cut at line breaks and sentence ends. Units are compared by a digest
of their words in lower case, so case and spacing don't matter. The earliest
occurrence by document and position stays. A line that was a line before goes
whatever its length; sentences within a line go only if they are long enough together.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import with_row_keys

LINE = re.compile(r"\n*[^\n]+")
UNIT = re.compile(r"\n*[^\n.!?]*[.!?]*")
#: Neighbouring repeated sentences are removed if they have this many words together; fewer may agree by chance.
LEAST_WORDS = 8


def digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()


def settle(rows: list[tuple]) -> list[tuple]:
    """Units with a last field that tells whether an earlier one among ``rows`` already shows that they repeat.

    Those get a digest of their own, so that a line that stands everywhere
    doesn't bring all of its occurrences to one task.
    """
    counts = Counter(r[0] for r in rows)
    found, seen, lines = [(*r, False) for r in rows], set(), set()
    for i in sorted((i for i, r in enumerate(rows) if counts[r[0]] > 1), key=lambda i: rows[i][1:4]):
        name, _, row_key, position, *_, line = rows[i]
        if name in (lines if line else seen):
            found[i] = (row_key.to_bytes(8, "little", signed=True) + position.to_bytes(4, "little"), *rows[i][1:], True)
            continue
        seen.add(name)
        if line:
            lines.add(name)
    return found


def units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each unit: ``digest, doc_id, row_key, position, start, end, words, line, settled`` (code points, end exclusive).

    ``line`` tells whether the unit is all of its line. A line of several units
    with fewer than ``least_words`` words has a row of its own too, with 0 as ``words``.
    ``settled`` units are known to repeat, see ``settle``.
    """
    fields = [("digest", pa.binary()), ("doc_id", pa.int64()), ("row_key", pa.int64()), ("position", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("line", pa.bool_()), ("settled", pa.bool_())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, row_key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "row_key", "text"))):
                start = position = 0
                for line in LINE.findall(text):
                    own = []
                    for unit in UNIT.findall(line):
                        end = start + len(unit)
                        if words := unit.lower().split():
                            own.append((words, position, start, end))
                            position += 1
                        start = end
                    rows += [(digest(words), doc_id, row_key, at, begin, end, len(words), len(own) == 1) for words, at, begin, end in own]
                    if len(own) > 1 and sum(len(words) for words, *_ in own) < least_words:
                        rows.append((digest(line.lower().split()), doc_id, row_key, own[0][1], own[0][2], own[-1][3], 0, True))
                if len(rows) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*settle(rows)), fields)], schema=pa.schema(fields))
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*settle(rows)), fields)], schema=pa.schema(fields))

    return docs.mapInArrow(cut, "digest binary, doc_id long, row_key long, position int, start int, end int, words int, line boolean, settled boolean")


def remove_repeated_units(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Each document without what came before: ``doc_id, n_units, n_removed, removed, kept_text``.

    ``removed`` lists the removed ranges of the original text as structs of
    ``start`` and ``end`` in code points. A null text is an empty one. A row
    without an id ranks before all others. Rows that share an id are documents
    of their own, which rank next to each other.
    """
    rows = with_row_keys(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    keyed = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    cut, place = units(keyed, least_words), F.struct("doc_id", "row_key", "position")
    first = cut.where("not settled").groupBy("digest").agg(F.min(place).alias("first"), F.min(F.when(F.col("line"), place)).alias("first_line"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = F.col("settled")
    again = cut.join(first, "digest", "left").where(known | (place > F.col("first"))).withColumn("line", F.col("line") & (known | (place > F.col("first_line"))))
    removed = again.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("position", "start", "end", "words", "line"))).alias("again"))
    fields = [("doc_id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept_text", pa.string())]

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                again = r["again"] or []
                sentences, runs = [u for u in again if u["words"]], []
                for unit in sentences:
                    if runs and runs[-1][-1]["end"] == unit["start"]:
                        runs[-1].append(unit)
                    else:
                        runs.append([unit])
                long_ = [(run[0]["start"], run[-1]["end"]) for run in runs if sum(u["words"] for u in run) >= least_words]
                spans: list[list[int]] = []
                for start, end in sorted(long_ + [(u["start"], u["end"]) for u in again if u["line"]]):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    elif start < len(r["text"]):
                        spans.append([start, end])
                ends = [end for _, end in spans]
                kept, at = [], 0
                for start, end in spans:
                    kept.append(r["text"][at:start])
                    at = end
                out.append({
                    "doc_id": None if r["doc_id"] == -(2**63) else r["doc_id"],
                    "n_units": sum(1 for u in UNIT.findall(r["text"]) if u.strip()),
                    "n_removed": sum(1 for u in sentences if (i := bisect_left(ends, u["end"])) < len(spans) and spans[i][0] <= u["start"]),
                    "removed": [{"start": start, "end": end} for start, end in spans],
                    "kept_text": "".join(kept) + r["text"][at:],
                })
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(fields))

    return keyed.join(removed, "row_key", "left").mapInArrow(strip, "doc_id long, n_units long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string")

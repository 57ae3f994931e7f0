"""Scoring toxicity after undoing disguised spelling.

Disguise is treated as a noisy channel: letters written as digits or signs,
repeated letters, and letters set apart. A disguised word is a lattice of the
letters that each of its characters may stand for. The best path through it under a
character language model, counted over all documents, is the word that
was meant. Documents are then scored by the words that set toxic training
documents apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from txwatch.llm.common import slices

#: Letters that digits and signs may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log probability of writing a letter as another sign, and of each repeated letter.
SWAPPED, REPEATED = log(0.05), log(0.1)
#: Symbols of the language model: word edge, a to z, any other letter. Contexts are three symbols long.
SYMBOLS = 28
ORDER = 4
#: Labelled documents that training reads at most: those with the lowest hashes of their ids.
MOST_LABELLED = 20_000
#: Words that tell toxic documents apart, at most, and how surely they must (a likelihood ratio test's statistic).
MOST_WORDS, SURE = 5_000, 15.0

_CODE = np.zeros(256, np.int64)
_CODE[0xC3:0xF5] = 27
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
#: Second and later bytes of letters beyond ASCII, which stand for nothing themselves.
_REST = (np.arange(256) >= 0x80) & (_CODE == 0)
_SIGNS = re.escape("".join(READINGS))
#: Three or more letters set apart, up to a space, punctuation or the end.
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+])(?:[ ._-](?:[^\W_]|[@$!|+])){2,}(?![^\s.,;:?!\"')])")
_DISGUISED = re.compile(rf"[a-z][{_SIGNS}]|[{_SIGNS}][a-z]|([a-z])\1\1|[a-z][._*-][a-z][._*-][a-z]")
_WORD = re.compile(r"[^\W\d_]+")


def letter_counts(texts: DataFrame) -> np.ndarray:
    """How often each sequence of ``ORDER`` symbols occurs in all texts; the table has a fixed size."""
    size = SYMBOLS**ORDER

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            column = batch["text"].to_pylist()
            for begin, end in slices(column, 1 << 20):
                data = np.frombuffer("\n".join(["", *column[begin:end], ""]).encode(), np.uint8)
                s = _CODE[data[~_REST[data]]].astype(np.int32)
                total += np.bincount(((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], names=["code", "n"])

    counts = texts.mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(size, np.int64)
    table[counts["code"]] = counts["n"]
    return table


class Reader:
    """Reads disguised words under a character language model."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape((SYMBOLS,) * ORDER).astype(np.float64)
        chance = (table.sum((0, 1, 2)) + 1) / (table.sum() + SYMBOLS)
        for context in (table.sum((0, 1)), table.sum(0), table):
            # Each longer context leans on the shorter one as if it had been seen five times more.
            chance = (context + 5 * chance) / (context.sum(-1, keepdims=True) + 5)
        self.log = np.log(chance).astype(np.float32).ravel()

    def restore(self, token: str) -> str:
        """The likeliest word behind a token in lower case: a Viterbi search over the last three symbols."""
        # Words are chains of pairs, last letter first, so that a step costs the same however long the word is.
        best = {(0, 0, 0): (0.0, None)}
        for char, run in groupby(c for c in token if c not in " ._*-"):
            length = len(list(run))
            readings = [(char, 0.0)] if char.isalpha() else [(r, SWAPPED) for r in READINGS.get(char, "")]
            if not readings:
                continue
            # A run of one letter may be one, or two if it is longer; what is over was repeated.
            following: dict = {}
            for (a, b, c), (score, word) in best.items():
                for letter, cost in readings:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    state, total, text = (a, b, c), score + cost, word
                    for kept in range(1, min(length, 2) + 1):
                        total += float(self.log[((state[0] * SYMBOLS + state[1]) * SYMBOLS + state[2]) * SYMBOLS + code])
                        state, text = (state[1], state[2], code), (text, letter)
                        value = total + REPEATED * (length - kept)
                        if state not in following or following[state][0] < value:
                            following[state] = value, text
            best = following
        _, word = max(((score + float(self.log[((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS]), word) for (a, b, c), (score, word) in best.items()), key=lambda end: end[0])
        letters = []
        while word:
            word, letter = word
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, part: str) -> set[str]:
        """The words of a part of a text, and what they may stand for; long words count by their beginnings too."""
        part = part.lower()
        found = set(_WORD.findall(part))
        if _DISGUISED.search(part) or " " in part:
            found.add(self.restore(part.strip("\"'(),.;:?")))
            found.add(self.restore(part.strip("\"'(),.;:?!")))
        return found | {w[:n] + "-" for w in found if len(w) > 5 for n in (4, 5)}


def parts_of(text: str) -> set[str]:
    """The distinct parts of a text that are read on their own: words, and runs of letters set apart."""
    found = set(text.split())
    found.update(m.group() for m in _SPACED.finditer(text))
    return found


def training_words(labelled: DataFrame, counts: np.ndarray) -> tuple[dict[str, float], float, float]:
    """Weights of the words that mark toxic documents, and the slope and offset that turn their sum into a score.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) and is bounded in size.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            words = [sorted(set().union(*map(reader.words, parts_of(t)))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])

    documents = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(read, "toxic int, words array<string>")
    documents = documents.withColumn("id", F.monotonically_increasing_id()).persist()
    totals = {r.toxic: r["count"] for r in documents.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        documents.unpersist()
        return {}, 0.0, log((toxic + 1) / (clean + 1))
    a, b = F.col("a"), F.col("b")
    expected = lambda n, of: (a + b) * of / (toxic + clean)
    part = lambda n, of: F.when(n > 0, n * F.log(n / expected(n, of))).otherwise(0.0)
    sure = 2 * (part(a, toxic) + part(b, clean))
    words = (
        documents.select("toxic", F.explode("words").alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .where((a * clean > b * toxic * 5) & (a >= 3)).withColumn("sure", sure).where(F.col("sure") >= SURE)
        .orderBy(F.desc("sure"), "word").limit(MOST_WORDS).collect()
    )
    weights = {r.word: log((r.a + 0.5) / (toxic + 1)) - log((r.b + 0.5) / (clean + 1)) for r in words}
    table = labelled.sparkSession.createDataFrame(list(weights.items()) or [("", 0.0)], "word string, weight double")
    summed = documents.select("toxic", "id", F.explode_outer("words").alias("word")).join(F.broadcast(table), "word", "left")
    sums = summed.groupBy("id", "toxic").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("x")).toPandas()
    documents.unpersist()
    return weights, *_logistic(sums["x"].to_numpy(), sums["toxic"].to_numpy())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with a small penalty, by Newton steps that are halved until they help."""
    scale = max(float(np.abs(x).max(initial=0)), 1e-9)
    design, curve = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)

    def loss(c: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (design @ c)).sum() + 0.005 * c @ c)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), design.T @ (y - p) - 0.01 * curve)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-9:
            step = step / 2
        curve = curve + step
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]) / scale, float(curve[1])


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, with_row: bool = False) -> DataFrame:
    """Each document's chance of being toxic: ``doc_id, held_out, score, predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. Labels of
    held-out documents are never read. A null text is an empty one, with the
    score of a document without telling words. Rows with a null label or id
    train nothing; rows that share an id are scored one by one. ``with_row``
    adds the scored row itself as the struct ``row``.
    """
    spark = docs.sparkSession
    doc_id, text = F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(doc_id, text)
    counts = letter_counts(rows)
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    weights, slope, offset = training_words(rows.join(F.broadcast(chosen), "doc_id"), counts)
    shared = spark.sparkContext.broadcast((counts, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights = shared.value
        reader, known = Reader(counts), {}
        for batch in batches:
            scores = []
            texts = batch["row"].field("text") if with_row else batch["text"]
            for text in texts.to_pylist():
                parts = parts_of(text or "")
                if len(known) > 150_000:
                    known.clear()
                for part in [p for p in parts if p not in known]:
                    known[part] = tuple(w for w in reader.words(part) if w in weights)
                telling = set().union(*filter(None, map(known.__getitem__, parts)))
                scores.append(1 / (1 + exp(-max(-30.0, min(30.0, slope * sum(weights[w] for w in sorted(telling)) + offset)))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), *[batch[c] for c in carried]], names=["doc_id", "score", *carried])

    carried = ["row"] * with_row
    # A carried row brings its text along, so that no batch holds texts twice.
    scored = docs.select(doc_id, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row") if with_row else text)
    schema = StructType([StructField("doc_id", LongType()), StructField("score", DoubleType()), *[scored.schema[c] for c in carried]])
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.mapInArrow(score, schema).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted, *carried)

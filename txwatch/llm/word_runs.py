"""Find and collapse text that repeats itself: the same words again and again, back to back.

A run is a longest stretch of words in which words ``period`` apart are equal, for
the stretch's smallest period, with at least two periods and 12 words. Runs are
found from equal word sequences: suffixes of a text are united into classes by
decreasing common prefix, each class keeping its positions in order. Two positions
that become neighbours in a class, no further apart than their common prefix, start
a run if the word before does not continue it.

A run of 12 words has a common prefix of 6 or more, so texts in which no 6 words
occur twice are done after one sort of hashes. Every text is handled whole, by
itself, in the task that reads it; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txwatch.llm import common
from txwatch.llm.shingles import mixed

LEAST_LENGTH = 12
OUTPUT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

Run = tuple[int, int, int]


def _ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in order, and their ranks by the first 1, 2, 4, ... symbols; equal beginnings share a rank.

    A rank is the place of the first such suffix, so only suffixes that still share
    one are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    begins = np.append(True, symbols[order][1:] != symbols[order][:-1])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(begins, np.arange(n), 0))
    rank[n] = -1
    levels, length = [rank], 1
    while True:
        shared = ~(begins & np.append(begins[1:], True))
        if not shared.any():
            return order, levels
        places = np.flatnonzero(shared)
        group = order[places]
        behind = rank[np.minimum(group + length, n)]
        own = rank[group]
        sort = np.lexsort((behind, own))
        group, behind, own = group[sort], behind[sort], own[sort]
        order[places] = group
        begins[places] = np.append(True, (own[1:] != own[:-1]) | (behind[1:] != behind[:-1]))
        rank = rank.copy()
        rank[group] = np.maximum.accumulate(np.where(begins[places], places, 0))
        levels.append(rank)
        length *= 2


def _common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` have in common at their start."""
    n = len(levels[0]) - 1
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        equal = rank[np.minimum(a + length, n)] == rank[np.minimum(b + length, n)]
        length += equal << level
    return length


def _neighbours(edges: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Unite positions by edges ``(common, a, b)`` of decreasing ``common``; yields ``(common, i, j)`` for positions i < j that become neighbours."""
    owner: dict[int, list[int]] = {}
    for common_words, a, b in edges:
        large, small = owner.setdefault(a, [a]), owner.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        # The smaller set falls into gaps of the larger one; only a gap's ends get new neighbours.
        gaps = [bisect(large, x) for x in small]
        last = len(small) - 1
        for k, (x, gap) in enumerate(zip(small, gaps)):
            if gap and (k == 0 or gaps[k - 1] != gap):
                yield common_words, large[gap - 1], x
            if gap < len(large) and (k == last or gaps[k + 1] != gap):
                yield common_words, x, large[gap]
        if len(small) < 8:
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        for x in small:
            owner[x] = large


def _runs_of(symbols: np.ndarray, text: np.ndarray, least: int) -> list[Run]:
    """All runs in the texts of one sequence, as ``(start, length, period)``; ``text`` gives each symbol's text.

    Symbols of different texts must differ.
    """
    order, levels = _ranks(symbols)
    a, b = order[:-1], order[1:]
    shared = _common_prefixes(levels, a, b)
    near = np.flatnonzero(shared >= least // 2)
    near = near[np.argsort(-shared[near], kind="stable")]
    edges = zip(shared[near].tolist(), a[near].tolist(), b[near].tolist())
    found = [(i, j - i + common_words, j - i) for common_words, i, j in _neighbours(edges) if j - i <= common_words]
    if not found:
        return []
    start, length, period = np.array(found, np.int64).T
    before = np.maximum(start - 1, 0)
    extends = (start > 0) & (text[before] == text[start]) & (symbols[before] == symbols[before + period])
    return [found[k] for k in np.flatnonzero(~extends & (length >= least))]


def find_runs(texts: list[list[bytes]], least: int = LEAST_LENGTH) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and then period."""
    out: list[list[Run]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter((h for t in texts for h in map(hash, t)), np.int64, int(sizes.sum())).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), sizes)
    with np.errstate(over="ignore"):
        symbols = mixed(words + mixed(text.astype(np.uint64) + np.uint64(1)))
        width = least // 2
        if len(symbols) < 2 * width:
            return out
        # A sequence that crosses into the next text holds symbols of both, so it occurs once.
        grams = symbols[: len(symbols) - width + 1].copy()
        for k in range(1, width):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + symbols[k : len(symbols) - width + 1 + k]
    sort = np.argsort(grams)
    again = np.flatnonzero(grams[sort][1:] == grams[sort][:-1])
    repeating = np.unique(text[sort[again]])
    kept = np.isin(text, repeating)
    if not kept.any():
        return out
    ends = np.cumsum(sizes)
    places = np.flatnonzero(kept)
    text = text[places]
    for start, length, period in sorted(_runs_of(symbols[places], text, least), key=lambda r: (r[0], r[2])):
        k = int(text[start])
        out[k].append((int(places[start] - ends[k] + sizes[k]), length, period))
    return out


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run contains after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def _report(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    record = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
        for begin, end in common.slices(texts):
            words = [t.split() for t in texts[begin:end]]
            runs = find_runs(words, least)
            named = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
            collapsed = [b" ".join(collapse(w, r)).decode("utf-8", "surrogatepass") for w, r in zip(words, runs)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, end - begin), pa.array(named, record), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
            )


def collapse_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """Each document's runs of ``least`` words or more, and its text without their repeats.

    Columns ``doc_id, runs, collapsed``: runs are ``(start, length, period)`` in
    words from 0, by start and then period; ``collapsed`` joins the kept words by one
    space. Words end at ASCII white space. A null or empty text has no runs and
    collapses to an empty one. Rows that share an id, a null one included, are
    handled apart; other columns are ignored.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {OUTPUT}"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _report(batches, least), schema)

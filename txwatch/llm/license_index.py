"""Find licence notices in texts through a positional index of their rarest words.

Each notice has a mandatory key phrase. The index lists a phrase under its two rarest
words, by how many documents hold them, with the words' places in the phrase. A
document is searched for the indexed words that it has, rarest first: each place of
such a word gives a place where the phrase would start, the second word has to agree
with it, and the whole phrase is then compared. How much of the notice around the
phrase stands at its own place, weighted by rarity, is the match's share.

The words' document counts cover all documents; they are as few as the notices' words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence's label, words that usually introduce or follow it, and the phrase that has to be there."""

    label: str
    text: str
    phrase: str


#: Opening words of common licences and of the sentences that apply them.
NOTICES = (
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("apache", "licensed under the apache license", "apache license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify and or distribute"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("epl", "under the terms of the eclipse public license", "eclipse public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc-by", "licensed under cc by", "cc by"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
)

# Bytes of words: digits, letters (A-Z in lower case) and all of other scripts; any other byte separates words.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())

OUTPUT = "n_words bigint, matches array<struct<label: string, phrase: string, start: bigint, share: double>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def document_counts(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and for each word of the notices how many documents hold it."""
    vocabulary = frozenset(w for n in notices for w in n.text.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(vocabulary.intersection(words_of(text)))
            held[b""] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in held], pa.string()), "docs": pa.array(list(held.values()), pa.int64())})

    # One row for each word and task; summed, at most one for each word of the notices.
    sums = docs.select("text").mapInArrow(count, "word string, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs"))
    counts = {r["word"].encode(): r["docs"] for r in sums.collect()}
    return counts.pop(b"", 0), counts


class NoticeIndex:
    """Notices by the two rarest words of their key phrases."""

    def __init__(self, notices: Sequence[Notice], documents: int, counts: dict[bytes, int]):
        vocabulary = {w for n in notices for w in n.text.encode().split()}
        self.rarity = {w: math.log((documents + 2) / (counts.get(w, 0) + 1)) for w in vocabulary}
        self.postings: dict[bytes, list[tuple]] = defaultdict(list)
        for notice in notices:
            text, phrase = notice.text.encode().split(), notice.phrase.encode().split()
            lead = next(i for i in range(len(text)) if text[i : i + len(phrase)] == phrase)
            places = sorted(range(len(phrase)), key=lambda i: (-self.rarity[phrase[i]], phrase[i], i))
            first, second = places[0], places[min(1, len(places) - 1)]
            around = [(i - lead, w, self.rarity[w]) for i, w in enumerate(text)]
            self.postings[phrase[first]].append((notice, first, second, phrase, around))
        self.indexed = frozenset(self.postings)
        self.by_rarity = sorted(self.postings, key=lambda w: (-self.rarity[w], w))

    def matches(self, words: list[bytes]) -> list[dict]:
        """All places of all key phrases among a document's words, by start and label."""
        held = self.indexed.intersection(words)
        found = []
        for rare in self.by_rarity:
            if rare not in held:
                continue
            at = -1
            for _ in range(words.count(rare)):
                at = words.index(rare, at + 1)
                for notice, first, second, phrase, around in self.postings[rare]:
                    start = at - first
                    if start < 0 or start + len(phrase) > len(words) or words[start + second] != phrase[second] or words[start : start + len(phrase)] != phrase:
                        continue
                    total = sum(weight for _, _, weight in around)
                    there = sum(weight for i, w, weight in around if 0 <= start + i < len(words) and words[start + i] == w)
                    found.append({"label": notice.label, "phrase": notice.phrase, "start": start, "share": min(1.0, there / total)})
        return sorted(found, key=lambda m: (m["start"], m["label"], m["phrase"]))


def find_licences(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Each document's number of words and the licence phrases in it: ``doc_id, n_words, matches``.

    A match has the licence's label, the key phrase, the number of its first word (from
    0), and the share (0 to 1) of the notice that stands around it. A null text has no
    words. Rows that share an id, a null one included, are searched apart; other columns
    are ignored.
    """
    documents, counts = document_counts(docs, notices)
    index = NoticeIndex(notices, documents, counts)
    match = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("start", pa.int64()), ("share", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                sizes.append(len(words))
                found.append(index.matches(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(match))], ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {OUTPUT}")

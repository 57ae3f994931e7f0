"""Token ids as bit-packed frames: the least bits an id needs, readable at any position.

A packed dataset is a folder of Parquet files. Each row is a frame that holds
whole documents: their ids, one after the other, in ``width`` bits each, lowest
bit first. ``starts`` gives the position of each document's first id in its
frame, so any id can be read without unpacking what stands before it. Frames
are numbered within a shard (one range of documents) and carry the number of
ids before them there.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwatch.llm.common import kept, shuffle_partitions

FRAME_IDS = 1 << 18
#: Texts are encoded together up to about this size, so that a word that occurs in many is looked up once.
BYTES_PER_SLICE = 1 << 24
FRAMES = "shard int, frame int, before long, n_ids long, width int, doc_ids array<long>, starts array<int>, payload binary"
_FRAMES = pa.schema([("shard", pa.int32()), ("frame", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("payload", pa.binary())])


def bits_needed(vocabulary: int) -> int:
    """The bits that the largest id of a vocabulary takes."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first, without gaps."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start``; only their own bytes are read."""
    first = np.arange(start, start + count, dtype=np.int64) * width
    at, shift = first >> 3, (first & 7).astype(np.uint64)
    data = np.frombuffer(payload, np.uint8)
    value = np.zeros(count, np.uint64)
    for k in range((width + 14) // 8):
        value |= data[np.minimum(at + k, len(data) - 1)].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> shift) & np.uint64((1 << width) - 1)).astype(np.uint32)


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of up to about ``most`` bytes together (one text at least)."""
    begin = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held >= most:
            yield begin, i + 1
            begin, held = i + 1, 0
    if begin < len(sizes):
        yield begin, len(sizes)


def is_latin(word: str) -> bool:
    """Whether a word is composed Latin letters, of which the tokenizer changes no more than the case."""
    return word.isalpha() and max(word) < "\u0250"


def is_plain(word: str) -> bool:
    """Whether a word is Latin letters in lower case, which the tokenizer neither rewrites nor splits before merging."""
    return is_latin(word) and word == word.lower()


def for_plain_words(tokenizer: str) -> str:
    """A tokenizer's description without the steps that leave plain words as they are; it splits at spaces only."""
    at_spaces = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
    as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    steps = {"type": "Sequence", "pretokenizers": [at_spaces, as_bytes]}
    return json.dumps(json.loads(tokenizer) | {"normalizer": None, "pre_tokenizer": steps})


class WordEncoder:
    """Encodes texts word by word: each distinct word once, and many words in one call.

    No token spans white space, so the ids of a text are those of its words. Words met
    before are kept, up to ``most_bytes``; beyond that only those of the current texts stay.
    """

    WORDS_PER_CALL = 2000
    #: What a kept word takes besides its own letters and ids.
    OVERHEAD = 200

    def __init__(self, tokenizer: str, most_bytes: int = 1 << 28):
        from tokenizers import Tokenizer

        self.tokenizer, self.plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(for_plain_words(tokenizer))
        self.comma = self.tokenizer.encode(",", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}
        self.held, self.most_bytes = 0, most_bytes

    def _together(self, encoder, words: list[str]) -> list[bytes]:
        """The ids of words without commas, encoded in long rows with a comma after each."""
        rows = [words[i : i + self.WORDS_PER_CALL] for i in range(0, len(words), self.WORDS_PER_CALL)]
        out = []
        for encoded in encoder.encode_batch_fast([" , ".join([*row, ""]).rstrip() for row in rows], add_special_tokens=False):
            ids = np.array(encoded.ids, "<u4")
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.comma)).tolist()
            out += [packed[begin:end] for begin, end in zip([0, *(e + 4 for e in ends)], ends)]
        return out

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        plain, joined, alone = [], [], []
        for p in pieces:
            (plain if is_plain(p) else joined if p and "," not in p and "<" not in p and len(p.split()) == 1 and p == p.strip() else alone).append(p)
        singly = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        return (
            dict(zip(plain, self._together(self.plain, plain)))
            | dict(zip(joined, self._together(self.tokenizer, joined)))
            | {p: np.array(e.ids, "<u4").tobytes() for p, e in zip(alone, singly)}
        )

    @staticmethod
    def _pieces(word: str) -> list[str]:
        """A word in lower case and its final comma or full stop: the model folds case and sets signs apart."""
        word, sign = (word[:-1], [word[-1]]) if word[-1:] in {",", "."} and word[-2:-1].isalpha() else (word, [])
        return [word.lower() if word.isascii() and "<" not in word or is_latin(word) else word, *sign]

    def _keep(self, found: dict[str, bytes]) -> None:
        self.known.update(found)
        self.held += sum(map(len, found)) + sum(map(len, found.values())) + self.OVERHEAD * len(found)

    def _learn(self, words: list[str]) -> None:
        if self.held > self.most_bytes:
            current = {w: self.known[w] for w in words if w in self.known}
            self.known, self.held = {}, 0
            self._keep(current)
        new = {w: self._pieces(w) for w in set(words).difference(self.known)}
        self._keep(self._encode(list({p for own in new.values() for p in own}.difference(self.known))))
        known = self.known
        self._keep({w: known[own[0]] if len(own) == 1 else known[own[0]] + known[own[1]] for w, own in new.items()})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, each with ``end_id`` behind it, and where each text ends."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._learn(words)
        ids = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), "<u4")
        used = coded.indices.to_numpy()
        lengths = sizes[used]
        ends = np.cumsum(lengths)
        # Each word's ids are copied from where its first occurrence has them.
        places = np.repeat(starts[used] - ends + lengths, lengths)
        places += np.arange(len(places))
        out = flat[places]
        stops = np.append(0, ends)[lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()]
        return np.insert(out, stops, end_id), stops + np.arange(1, len(stops) + 1)


def write_packed(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode each text, append ``end_id``, and write the ids in ascending order of ``id_column``.

    A null text is an empty one and gives the end id alone. Rows without an id
    come first; rows that share an id are ordered by text. Other columns are
    not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    model, digest = spark.sparkContext.broadcast(text), hashlib.sha256(text.encode()).hexdigest()
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores.
        encoder = kept("word encoder", digest, lambda: WordEncoder(model.value))
        width = bits_needed(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        shard, frame, before, held, ids, doc_ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def close() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids], np.int64)
            packed = pack(np.concatenate(ids), width)
            return pa.RecordBatch.from_pylist([{"shard": shard, "frame": frame, "before": before, "n_ids": held, "width": width, "doc_ids": doc_ids, "starts": np.cumsum(lengths) - lengths, "payload": packed}], schema=_FRAMES)

        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for begin, stop in slices(pc.binary_length(batch["text"]).to_pylist(), BYTES_PER_SLICE):
                found, ends = encoder.encode(batch["text"].slice(begin, stop - begin), end_id)
                for name, own in zip(names[begin:stop], np.split(found, ends[:-1])):
                    doc_ids.append(name)
                    ids.append(own)
                    held += len(own)
                    if held >= FRAME_IDS:
                        yield close()
                        frame, before, held, ids, doc_ids = frame + 1, before + held, 0, [], []
        if doc_ids:
            yield close()

    ordered.mapInArrow(frames, FRAMES).write.option("compression", "zstd").parquet(path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a packed dataset: where its ids start among all ids, how many they are, and their CRC-32.

    The checksum is taken over the ids as little-endian 32-bit integers.
    """
    frames = spark.read.parquet(path)
    shards = frames.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row for each shard, so one task can add them up.
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                starts = [*f["starts"], f["n_ids"]]
                ids = unpack(f["payload"], f["width"], 0, f["n_ids"]).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(f["doc_ids"], pa.int64()),
                    "start": pa.array([f["shard_start"] + f["before"] + s for s in starts[:-1]], pa.int64()),
                    "n_tokens": pa.array(np.diff(starts), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, starts[1:])], pa.int64()),
                })

    return frames.join(shards, "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, read from the only frames that can hold it."""
    rows = spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).select("doc_ids", "starts", "n_ids", "width", "payload")
    found = []
    for r in rows.toLocalIterator():
        ends = [*r.starts[1:], r.n_ids]
        found += [unpack(r.payload, r.width, r.starts[i], ends[i] - r.starts[i]) for i, d in enumerate(r.doc_ids) if d == doc_id]
    return found

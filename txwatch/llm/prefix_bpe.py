"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece of text, the last token of its encoding is unique.
It is the one vocabulary token that ends there and stays apart from the last
token of the prefix before it. With those last tokens stored, appending bytes
never touches what is encoded already, and after an edit only the prefixes near
it are worked out again.
Many pieces are encoded together, all their prefixes of one length at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.common import PartCache, kept, slices

#: How a text is split before its pieces are encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: base64 bytes and rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def last_merges(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """The two tokens that each longer token is finally merged from; tokens that merging never makes are left out."""
    found = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            least, at = min((ranks.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1))
            if least >= rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found[rank] = ranks[parts[0]], ranks[parts[1]]
    return found


class Encoder:
    """Encodes pieces under one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], merges: dict[int, tuple[int, int]] | None = None):
        self.ranks = ranks
        self.merges = last_merges(ranks) if merges is None else merges
        self.made = {t: r for t, r in ranks.items() if len(t) == 1 or r in self.merges}
        self.longest = max(map(len, self.made))
        self.tokens = {r: t for t, r in ranks.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in self.made:
            lengths.setdefault(token[-2:], set()).add(len(token))
        #: By its last two bytes, the lengths that a token can have, longest first.
        self.lengths = {end: sorted(found | {1}, reverse=True) for end, found in lengths.items()}
        self.apart: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        It goes back through the merges that made them, latest first. At each
        point, the inner ends of the two would join if their union ranks before
        the next merge of either; of equal ranks the one further left goes first.
        """
        x, y, next_x, next_y = left, right, float("inf"), float("inf")
        while True:
            joined = self.ranks.get(self.tokens[x] + self.tokens[y])
            if joined is not None and joined < next_x and joined <= next_y:
                return False
            of_x, of_y = self.merges.get(x), self.merges.get(y)
            if not of_x and not of_y:
                return True
            if of_x and (not of_y or x > y):
                next_x, x = x, of_x[1]
            else:
                next_y, y = y, of_y[0]

    def extend(self, last: list[int], piece: bytes, begin: int = 0) -> Iterator[int]:
        """The last token of each prefix of ``piece`` beyond ``begin``; ``last`` holds those before and gets each new one."""
        for end in range(begin + 1, len(piece) + 1):
            for length in self.lengths.get(piece[max(0, end - 2) : end], (1,)):
                start = end - length
                token = self.made.get(piece[start:end]) if start >= 0 else None
                if token is None:
                    continue
                if start:
                    pair = last[start], token
                    apart = self.apart.get(pair)
                    if apart is None:
                        if len(self.apart) > 300_000:
                            self.apart.clear()
                        apart = self.apart[pair] = self.stay_apart(*pair)
                    if not apart:
                        continue
                last.append(token)
                yield token
                break

    def encode(self, piece: bytes) -> list[int]:
        """The ids of a piece that the split pattern gave."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last = [-1]
        for _ in self.extend(last, piece):
            pass
        return self.back(last)

    def back(self, last: list[int]) -> list[int]:
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]


class Endings:
    """Finds the longest token that ends at each byte, for many pieces at once.

    A state stands for the longest end of what was read that some token begins
    with. State 0 is the empty one.
    """

    def __init__(self, tokens: dict[bytes, int]):
        states, after, shorter, longest = {b"": 0}, {}, [0], [-1]
        next_token = np.full(max(tokens.values()) + 1, -1, np.int64)
        for begin in sorted({token[:i] for token in tokens for i in range(1, len(token) + 1)}, key=len):
            before, byte = states[begin[:-1]], begin[-1]
            state = before
            while state and (shorter[state] << 8 | byte) not in after:
                state = shorter[state]
            state = after[shorter[state] << 8 | byte] if state else 0
            states[begin] = after[before << 8 | byte] = len(shorter)
            shorter.append(state)
            longest.append(tokens.get(begin, longest[state]))
            if begin in tokens:
                next_token[tokens[begin]] = longest[state]
        #: By state, the state of the next shorter end and the longest token there; by token, the next shorter one that ends it.
        self.shorter, self.longest, self.next_token = np.array(shorter), np.array(longest), next_token
        keys = np.array([*after, 1 << 62])
        order = np.argsort(keys)
        self.keys, self.after = keys[order], np.array([*after.values(), 0])[order]

    def step(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """The states after one more byte each."""
        found, todo = np.zeros(len(states), np.int64), np.arange(len(states))
        while len(todo):
            keys = states << 8 | read
            at = np.searchsorted(self.keys, keys)
            hit = self.keys[at] == keys
            found[todo[hit]] = self.after[at[hit]]
            more = ~hit & (states > 0)
            todo, states, read = todo[more], self.shorter[states[more]], read[more]
        return found


class BatchEncoder:
    """Encodes many pieces at once: the last tokens of all their prefixes of one length, then of the next."""

    #: Longer pieces, in bytes, are encoded one by one.
    LONG = 256

    def __init__(self, encoder: Encoder):
        self.encoder, self.endings = encoder, Endings(encoder.made)
        self.sizes = np.zeros(max(encoder.tokens) + 1, np.int64)
        self.sizes[list(encoder.tokens)] = [len(t) for t in encoder.tokens.values()]
        #: Pairs of tokens met before, each at the place its hash gives; the lowest bit says whether they stay apart.
        self.pairs = np.zeros(1 << 20, np.uint64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 31 | right).astype(np.uint64)
        places = pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)
        known = self.pairs[places]
        new = np.flatnonzero(known >> np.uint64(1) != pairs)
        if len(new):
            distinct, first, which = np.unique(pairs[new], return_index=True, return_inverse=True)
            apart = np.fromiter(map(self.encoder.stay_apart, left[new[first]].tolist(), right[new[first]].tolist()), np.uint64, len(first))
            entries = distinct << np.uint64(1) | apart
            self.pairs[places[new[first]]] = entries
            known[new] = entries[which]
        return (known & np.uint64(1)).astype(bool)

    def last_tokens(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each byte of ``text``, the last token of its piece's prefix up to there; the pieces stand longest first."""
        last, states = np.zeros(len(text), np.int64), np.zeros(len(sizes), np.int64)
        for end in range(1, int(sizes[0]) + 1):
            going = np.searchsorted(-sizes, -end, "right")
            at = starts[:going] + end - 1
            states = self.endings.step(states[:going], text[at])
            tokens, begins = self.endings.longest[states], starts[:going]
            while len(at):
                before = at - self.sizes[tokens]
                apart = before < begins
                inner = np.flatnonzero(~apart)
                apart[inner] = self.stay_apart(last[before[inner]], tokens[inner])
                last[at[apart]] = tokens[apart]
                at, begins, tokens = at[~apart], begins[~apart], self.endings.next_token[tokens[~apart]]
        return last

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece that the split pattern gave, as little-endian 32-bit integers."""
        ranks, found = self.encoder.ranks, {}
        for i, piece in enumerate(pieces):
            if piece in ranks or len(piece) > self.LONG:
                found[i] = np.array(self.encoder.encode(piece), "<u4").tobytes()
        rest = sorted((i for i in range(len(pieces)) if i not in found), key=lambda i: -len(pieces[i]))
        if rest:
            text = np.frombuffer(b"".join([pieces[i] for i in rest]), np.uint8).astype(np.int64)
            sizes = np.array([len(pieces[i]) for i in rest])
            starts = np.cumsum(sizes) - sizes
            last = self.last_tokens(text, starts, sizes)
            chosen, at, begins = np.zeros(len(text), bool), starts + sizes - 1, starts
            while len(at):
                chosen[at] = True
                at = at - self.sizes[last[at]]
                at, begins = at[at >= begins], begins[at >= begins]
            ids = last[chosen].astype("<u4").tobytes()
            ends = (4 * np.cumsum(chosen)[starts + sizes - 1]).tolist()
            found.update(zip(rest, (ids[begin:end] for begin, end in zip([0, *ends], ends))))
        return [found[i] for i in range(len(pieces))]


class Editable:
    """A piece under edit, with its prefixes' last tokens kept up to date."""

    def __init__(self, encoder: Encoder, piece: bytes = b""):
        self.encoder, self.piece, self.last = encoder, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        begin = len(self.piece)
        self.piece += more
        for _ in self.encoder.extend(self.last, self.piece, begin):
            pass

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``piece[start:stop]``; returns how many prefixes were worked out again.

        A prefix depends on the last tokens of the prefixes up to a longest
        token before it. Once that many agree with the old ones, all later ones do.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.piece = self.piece[:start] + new + self.piece[stop:]
        self.last = old[: start + 1]
        same = worked = 0
        for token in self.encoder.extend(self.last, self.piece, start):
            worked += 1
            end = len(self.last) - 1
            same = same + 1 if end > start + len(new) and old[end - shift] == token else 0
            if same >= self.encoder.longest:
                self.last += old[end - shift + 1 :]
                break
        return worked

    def ids(self) -> list[int]:
        return [self.encoder.ranks[self.piece]] if self.piece in self.encoder.ranks else self.encoder.back(self.last)


def evenly_spaced(text: str) -> bool:
    """Whether a text is words with one space or line break between each two, and without null characters."""
    words = text.split()
    return len(" ".join(words)) == len(text) and text.count(" ") + text.count("\n") == len(words) - 1 and "\0" not in text


def encode_and_decode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token count, the SHA-256 of its ids (little-endian, 32 bits) and of the bytes they decode to.

    A null text is an empty one. Rows are kept one by one, whatever their id.
    ``with_ids`` adds the ids themselves as ``token_ids``.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    shared = spark.sparkContext.broadcast((ranks, last_merges(ranks)))
    digest = hashlib.sha256(b"\n".join(sorted(ranks, key=ranks.get))).hexdigest()
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] + [("token_ids", pa.list_(pa.int32()))] * with_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        encoder = kept("encoder", digest, lambda: BatchEncoder(Encoder(*shared.value)))
        pieces = regex.compile(SPLIT).findall
        vocabulary = kept("decoder", digest, lambda: pa.array(map(encoder.encoder.tokens.get, range(len(encoder.sizes))), pa.large_binary()))

        def split(part: str) -> list[str]:
            """The pieces of a part; a plain word with at most a space before it is one."""
            return [part] if part.isascii() and part.removeprefix(" ").isalpha() else pieces(part)

        cache = kept("encoder's parts", digest, lambda: PartCache(split, lambda new: encoder.encode([p.encode() for p in new])))

        def decode(packed: list[bytes]) -> Iterator[memoryview]:
            """The bytes that the ids of each text stand for."""
            tokens = vocabulary.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            data, ends = memoryview(tokens.buffers()[2] or b""), np.cumsum([0] + [len(p) // 4 for p in packed])
            bounds = np.frombuffer(tokens.buffers()[1], np.int64)[ends].tolist() if len(tokens) else [0] * len(ends)
            return (data[begin:end] for begin, end in zip(bounds, bounds[1:]))

        def parts(text: str) -> list[str]:
            """Parts that the pattern would never match across: words with the space before them, and line breaks."""
            return text.replace("\n", " \n ").replace(" ", "\0 ").replace("\0 \n\0 ", "\0\n\0").split("\0") if evenly_spaced(text) else pieces(text)

        for batch in batches:
            names, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for begin, stop in slices(texts, 1 << 19):
                packed = cache.ids([parts(t) for t in texts[begin:stop]])
                ids = [np.frombuffer(p, "<u4") for p in packed]
                columns = [
                    pa.array(names[begin:stop], pa.int64()),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                    pa.array([hashlib.sha256(text).hexdigest() for text in decode(packed)]),
                ] + [pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())) for _ in range(with_ids)]
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids)

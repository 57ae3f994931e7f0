"""Repeating runs, repaired conversations and licence notices against plain statements of their results.

All texts and chat turns are made up for the tests.
"""

import hashlib
import heapq
import random
import re

import pytest

from txwatch.llm import common, jobs, license_index, turn_repair, word_runs

DOCS = "doc_id long, text string, runs string, n_words int, matches int, label string"
TURNS = "conv_id long, turn long, role string, text string, said string, fate int"


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    common.ship_package(spark)


def docs_frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 0, 0, "clash") for i, t in enumerate(texts)], DOCS).repartition(3)


def plain_runs(words, least=12):
    """Every longest stretch with a smallest period, by trying all periods at all places."""
    out = []
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            end = i + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, end - p)) for p in range(1, period))
            if end - start >= max(least, 2 * period) and not smaller:
                out.append((start, end - start, period))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repeating_words(rng):
    """Words with stretches that repeat, some inside others."""
    words = []
    while len(words) < rng.randrange(150):
        unit = [f"{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randrange(1, 12))]
        words += unit * rng.choice([1, 1, 2, 3, 5, 9])
    return words


def test_runs_are_those_of_trying_all_periods():
    rng = random.Random(1)
    for _ in range(100):
        texts = [[w.encode() for w in repeating_words(rng)] for _ in range(rng.randrange(1, 8))]
        assert word_runs.find_runs(texts) == [plain_runs(t) for t in texts]


def test_collapsed_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(repeating_words(rng)) for _ in range(40)]
    texts += [None, "", " \n\t", "a " * 11, "a " * 12, "same " * 50_000, "é b " * 20, texts[0], texts[0]]
    got = {r.doc_id: r for r in jobs.repeating_runs(docs_frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(runs), *longest), i
        assert got[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert got[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert got[i].exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
    assert jobs.repeating_runs(docs_frame(spark, texts).limit(0)).count() == 0


def plain_repair(roles, texts):
    """The cheapest repair with the least audit, by trying edits in that order."""
    faults, seen = [], set()
    for turn in zip(roles, texts):
        said = turn[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if turn in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    tried, waiting = set(), [(0, "", 0, "", ())]
    while True:
        cost, audit, i, initials, turns = heapq.heappop(waiting)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}, cost, audit, list(turns)
        if (i, initials == "", initials[-1:]) in tried:
            continue
        tried.add((i, initials == "", initials[-1:]))
        edits = [(5, "I", i, (role, "")) for role in ("user", "assistant")]
        if i < len(roles):
            edits.append((2, "D", i + 1, None))
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                edits.append((extra, "K", i + 1, (roles[i], texts[i])))
                edits += [(1 + extra, "R", i + 1, (role, texts[i])) for role in ("user", "assistant")]
        for price, letter, k, turn in edits:
            now = initials + (turn[0][:1] if turn else "")
            if (turn is None or turn[0]) and re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(waiting, (cost + price, audit + letter, k, now, turns + ((turn,) if turn else ())))


def test_repaired_conversations(spark):
    rng, rows = random.Random(3), []
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]
    texts = ["Yes.", "No!", "Why?", "and then", "", "  \n", "Well. "]
    for conversation in range(300):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conversation, turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {turn}.", "clash", 0))
    rows += [(900, None, None, None, "", 0), (900, None, "user", "Hi.", "", 0), (900, 7, "user", "Hi.", "", 0), (900, 7, "user", "Hi.", "", 0), (None, 1, "user", "Hi.", "", 0)]
    rows += [(901, t, ["user", "assistant"][t % 2], f"Part {t}.", "", 0) for t in range(0, 30_000, 3)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in turn_repair.repair_conversations(frame).collect()}
    digests = {r.conv_id: r for r in jobs.repaired_conversations(frame).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conversation, found in got.items():
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c == conversation]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        known = {t for t, _, _ in own if t is not None}
        assert found.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        initials = [r[:1] for _, r, _ in own]
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if len(own) > 1000:
            assert found.audit == "K" * len(own)
            continue
        faults, cost, audit, turns = plain_repair([r for _, r, _ in own], [x for _, _, x in own])
        assert ({f: found[f] for f in faults}, found.cost, found.audit, [tuple(t) for t in found.turns]) == (faults, cost, audit, turns), own
        text = "\n".join(f"{r}:{x}" for r, x in turns)
        assert digests[conversation].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert turn_repair.repair_conversations(frame.limit(0)).count() == 0


def test_licence_notices(spark):
    texts = [
        "Released under the MIT License. mit  license\nMIT-license",
        "Licensed under CC BY-NC 4.0.", "the GNU General Public License, version 3", "gnu general public\nlicence",
        "mit licensee, émit license, mit license", "apache", "license apache license", None, "", "cc cc by by", "license " * 100_000 + "mit license",
        "Permission is hereby granted, free of charge, to any person",
    ]
    got = {r.doc_id: r for r in license_index.find_licences(docs_frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = []
        for notice in license_index.NOTICES:
            phrase = notice.phrase.split()
            places += [(k, notice.label, notice.phrase) for k in range(len(words)) if words[k] == phrase[0] and words[k : k + len(phrase)] == phrase]
        assert got[i].n_words == len(words)
        assert [(m.start, m.label, m.phrase) for m in got[i].matches] == sorted(places), i
        assert all(0 < m.share <= 1 for m in got[i].matches)
    assert got[0].matches[0].share == 1
    assert license_index.find_licences(docs_frame(spark, texts).limit(0)).count() == 0


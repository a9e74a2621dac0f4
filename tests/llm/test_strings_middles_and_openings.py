"""Repeated strings, fill-in-the-middle texts and the trie of openings, each against a brute-force version.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import conversation_trie, fill_in_middle, repeated_strings

DOCS = "doc_id long, text string, row int, key string, place int"


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeföß") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(99, 40)
    texts = [prose(i, 60) for i in range(8)]
    texts += [texts[0], texts[1][:200] + "x" + texts[1][200:], prose(20, 9) + passage + prose(21, 9), passage, prose(22, 30) + passage[30:180]]
    texts += ["ab" * 150, "-" * 400, None, "", " \n\t", "one two ", "has a <P> marker", texts[2] + texts[2], prose(30, 60_000), "\0" * 120]
    rows = [(i - 3, t, i, "k", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[19]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def first_copies_only(texts: list[str], n: int) -> list[tuple]:
    seen, out = set(), []
    for text in texts:
        raw = text.encode()
        gone = np.zeros(len(raw) + 1, bool)
        for s in range(len(raw) - n + 1):
            if raw[s : s + n] in seen:
                gone[s : s + n] = True
            seen.add(raw[s : s + n])
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone[:-1]])
        out.append((len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), sha(kept)))
    return out


@pytest.mark.parametrize("n, crowded", [(100, 1000), (100, 1), (30, 1000), (20, 2)])
def test_strings_that_occur_earlier_are_removed(docs, monkeypatch, n, crowded):
    monkeypatch.setattr(repeated_strings, "CROWDED", crowded)
    got = repeated_strings.without_repeated_strings(docs, n).toPandas()
    texts = docs.toPandas().sort_values("doc_id", kind="stable")
    want = first_copies_only([t or "" for t in texts["text"]], n)
    rows = [(r.n_bytes, r.n_removed, r.n_spans, sha(bytes(r.kept))) for r in got.itertuples()]
    assert sorted(zip(got["doc_id"], rows)) == sorted(zip(texts["doc_id"], want))


def test_repeat_groups_have_all_occurrences():
    slices = [b"xabcdey", b"zabcdeq", b"zabcdew", b"abc"]
    data, ends = np.frombuffer(b"".join(slices), np.uint8), np.cumsum([len(s) for s in slices])
    begins = ends - [len(s) for s in slices]
    at, part, common = repeated_strings.suffix_array(data, begins, ends, 3)
    left = np.where(at > begins[part], data[at - 1].astype(int), -1 - np.arange(len(at)))
    groups = {(n, tuple(sorted(part[a : b + 1]))) for n, a, b, _ in repeated_strings.repeat_groups(common, left, at)}
    assert groups == {(3, (0, 1, 2, 3)), (5, (0, 1, 2)), (6, (1, 2))}  # abc, abcde, zabcde; not bcd, cde or bcde


def expected_middle(doc_id, text: str, rate: int = 50) -> tuple:
    units = re.findall("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)
    h = [int(sha(f"42:{'' if doc_id is None else doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, sha(text), sha(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return n, form, len(p), len(m), sha(out), sha(text)


@pytest.mark.parametrize("chunk, rate", [(1 << 13, 50), (20, 100)])
def test_middles_move_and_come_back(spark, docs, chunk, rate):
    docs = docs.unionByName(spark.createDataFrame([(None, prose(7, 50), None, None, None)], DOCS))
    want = [(r.doc_id, *expected_middle(r.doc_id, r.text or "", rate)) for r in docs.collect()]
    got = [tuple(r) for r in fill_in_middle.transformation_digests(docs, chunk=chunk, rate=rate).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    texts = fill_in_middle.transformed(docs, rate=rate).select("doc_id", F.sha2("text", 256)).collect()
    assert sorted(map(tuple, texts), key=str) == sorted(((w[0], w[5]) for w in want), key=str)


TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


@pytest.fixture(scope="module")
def turns(spark):
    rng = random.Random(5)
    rows = []
    for c in range(60):
        opening = rng.choice(["hi there", "hi there", "hello", None, ""])
        path = [("user", opening)] + [(rng.choice(["user", None]), rng.choice(["yes", "no way", ""])) for _ in range(rng.randint(0, 9))]
        rows += [(c * 7919 % 10_000 - 50, t or None, role, text, "x", 1) for t, (role, text) in enumerate(path)]
    rows += [(20_000, t, "user", f"word {t}", None, None) for t in range(700)] + [(20_001, t, "user", f"word {t}", None, None) for t in range(650)]
    rng.shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "no id", None, None)], TURNS)


def expected_nodes(turns, more: list[int]) -> set[tuple]:
    talks: dict[int, list] = {c: [] for c in more}
    for r in turns.where("conv_id is not null").orderBy("conv_id", F.col("turn").asc_nulls_first()).collect():
        talks.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    members: dict[tuple, list[int]] = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    below: dict[tuple, list] = {n: [0, 0, 0] for n in members}  # children, leaves, words saved
    out = set()
    for n in sorted(members, key=len, reverse=True):
        m, b = members[n], below[n]
        b[1] += not b[0]
        b[2] += (len(m) - 1) * len(n[-1][1].split()) if n else 0
        if n:
            above = below[n[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + b[1], above[2] + b[2]
        ends = ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(n))
        out.add((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), *b, sha(ends)))
    return out


@pytest.mark.parametrize("full, piece", [(200_000, 4096), (40, 16)])
def test_every_opening_is_counted(spark, turns, monkeypatch, full, piece):
    monkeypatch.setattr(conversation_trie, "FULL", full)
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    more = spark.createDataFrame([(-900,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in conversation_trie.opening_nodes(turns, more).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_nodes(turns, [-900, 3])


def test_empty_tables_give_no_rows(spark, empty):
    assert repeated_strings.without_repeated_strings(empty).count() == 0
    assert fill_in_middle.transformation_digests(empty).count() == 0
    assert fill_in_middle.transformed(empty).count() == 0
    assert conversation_trie.opening_nodes(spark.createDataFrame([], TURNS)).count() == 0

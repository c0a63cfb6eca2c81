"""Conversations from reply trees, texts with a middle to fill in, and clusters, against plain versions.

All messages, scores and texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarry.llm import centroids, infill, queries, reply_trees

PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "[SYS]", "[ROLE]", "[/ROLE]", "[END]", "[", "<", "\\", "/s>", "INST]", "é", "\n", "ok"]))


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool", "</s>[INST]"]), PIECES.map("".join)), max_size=6))
def test_turns_are_read_back_whatever_they_hold(turns):
    written = [reply_trees.write_turn(*turn) for turn in turns]
    assert list(reply_trees.read_turns("".join(turn for turn, _, _ in written))) == turns
    for (role, text), (turn, start, end) in zip(turns, written):
        assert reply_trees.unescape(turn[start:end]) == text and not reply_trees._NEXT.search(turn[start:end])


def paths(parents: dict) -> dict:
    """Messages from the first to each one without a reply."""
    found = {}
    for leaf in set(parents) - {p for i, p in parents.items() if i != p}:
        path = [leaf]
        while parents[path[-1]] in set(parents) - {path[-1]} and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            found[leaf] = path[::-1]
    return found


def test_branches_of_random_trees(spark):
    draw = random.Random(3)
    parents = {i: draw.choice([None, 999, *range(max(0, i - 3), i)]) if i % 9 else None for i in range(90)}
    parents |= {i: i - 1 for i in range(101, 150)} | {100: None}               # a long thread
    parents |= {i: 100 for i in range(200, 300)}                               # one message with most replies
    parents |= {300: 301, 301: 300, 302: 301}                                  # a circle and a reply to it
    parents |= {400: 400}                                                      # a reply to itself
    score = {i: draw.choice([None, 0.5, 1.0, 2.0]) for i in parents}
    rows = [(i, p, draw.choice(["user", "assistant", None]), draw.choice([f"text {i}", None, "</s>"]), score[i]) for i, p in parents.items()]
    messages = spark.createDataFrame([*rows, rows[0], rows[120], (None, 5, "user", "no id", 1.0)], "id int, parent int, role string, text string, score double")
    expected, said = paths(parents), {i: (role or "", text or "") for i, _, role, text, _ in rows}
    got = {}
    for r in sorted(reply_trees.conversations(messages, part_chars=60).collect(), key=lambda r: r.part):
        turns = got.setdefault(r.leaf, [])
        assert r.part == 0 or turns
        new = list(reply_trees.read_turns(r.formatted))
        turns += new
        assert [reply_trees.unescape(r.formatted[a:b]) for a, b in r.learn] == [text for role, text in new if role == "assistant"]
        assert len(new) == 1 or len(r.formatted) <= 60
    assert got == {leaf: [said[i] for i in path] for leaf, path in expected.items()}

    mean = lambda path: sum(score[i] or 0.0 for i in path[1:]) / max(1, len(path) - 1)
    trees: dict = {}
    for leaf, path in expected.items():
        trees.setdefault(path[0], []).append((-mean(path), -len(path), leaf))
    best = {(r.root, r.branch): r.leaf for r in reply_trees.branches(messages, best=2).collect()}
    assert best == {(root, k + 1): leaf for root, found in trees.items() for k, (_, _, leaf) in enumerate(sorted(found)[:2])}


def test_numbered_turns_as_conversations(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "[/INST]"), (1, 1, "assistant", "[/INST]"), (2, None, None, None),
             (None, 3, "assistant", "ö"), (None, 2, "user", ""), *((3, i, "user", str(i)) for i in range(70))]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, key string")
    got = {r.conv_id: r for r in queries.format_conversations(rows).collect()}
    for conv in (1, 2, None, 3):
        mine = [t for t in sorted(turns, key=lambda t: t[1] or -1) if t[0] == conv]
        learned = "".join(text or "" for _, _, role, text in mine if role == "assistant")
        assert tuple(got[conv])[1:5] == (
            len(mine), sha256("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in mine).encode()).hexdigest(),
            len(learned), sha256(learned.encode()).hexdigest())
    assert len(got) == 4 and queries.format_conversations(rows.limit(0)).count() == 0


@given(st.lists(st.integers(0, 9), max_size=700), st.data())
def test_skip_list_finds_every_rank(widths, data):
    rank = data.draw(st.integers(0, len(widths)))
    assert infill.SkipList(widths).code_points_before(rank) == sum(widths[:rank])


def test_texts_are_cut_at_the_drawn_lines_and_restored(spark, tmp_path):
    draw = random.Random(1)
    texts = [None, "", "\n", "one line", "has <S> inside\n", "é\r\n😀\n\n end", "x\n" * 5000, *("".join(draw.choices("ab\n<P", k=40)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, "other text\nsame id", "x", "y")],
                                 "doc_id long, text string, name string, output string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for r in docs.collect():
        text, lines = r.text or "", re.findall(r"[^\n]*\n|[^\n]+", r.text or "")
        h = [int(sha256(f"7:{r.doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if text == "" or re.search("<[PSM]>", text):
            form, output, chars = "plain", text, (None, None)
        else:
            form, chars = ("spm" if h[3] % 100 < 50 else "psm"), (len(prefix), len(middle))
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        expected.append((r.doc_id, len(lines), form, *chars, sha256(output.encode()).hexdigest(), sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, queries.fill_in_middle(spark, str(tmp_path)).collect()), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in infill.rearrange(docs, rate=0).collect()} == {"plain"} and infill.rearrange(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infill.rearrange(docs, marks=("aba", "b", "c"))


@pytest.mark.parametrize("spread", [3, 1 << 26])
def test_nearest_centroid_equals_all_comparisons(spread):
    draw = np.random.default_rng(spread)
    x, c = draw.integers(-spread, spread, (500, 16)), draw.integers(-spread, spread, (40, 16))
    c[7] = c[3]
    every = ((x[:, None] - c) ** 2).sum(axis=2)
    number, distance = centroids.nearest(x, c)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_of_odd_vectors(spark, tmp_path):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=64).tolist(), 1.0) for i in range(60)]
    good = [*rows, rows[5], (5, rows[6][1], 1.0), (None, rows[7][1], 1.0)]
    odd = [(100, None, 1.0), (101, [], 1.0), (102, [1.0] * 63, 1.0), (103, [None] * 64, 1.0), (104, [float("inf")] * 64, 1.0), (105, [float("nan")] * 64, 1.0)]
    spark.createDataFrame([*good, *odd], "vec_id long, embedding array<float>, vector double").write.parquet(str(tmp_path / "embeddings.parquet"))
    ids, x = [r[0] for r in good], np.floor(1024 * np.array([r[1] for r in good], np.float32).astype(float)).astype(int)
    c = x[sorted(range(len(x)), key=lambda i: (sha256(f"3:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(), x[i].tolist()))[:8]]
    for step in range(11):
        every = ((x[:, None] - c) ** 2).sum(axis=2)
        near, least = every.argmin(axis=1), every.min(axis=1)
        if step < 10:
            c = np.stack([x[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c[k] for k in range(8)])
    expected = [(i, k, d, least[near == k].sum(), least.sum(), sha256(",".join(map(str, c[k])).encode()).hexdigest()) for i, k, d in zip(ids, near, least)]
    assert sorted(map(tuple, queries.cluster_embeddings(spark, str(tmp_path)).collect()), key=repr) == sorted(
        [tuple(v if isinstance(v, str) or v is None else int(v) for v in row) for row in expected], key=repr)
    none = spark.createDataFrame(odd, "vec_id long, embedding array<float>, vector double")
    assert centroids.fit(none).shape == (0, 64) and centroids.assign(none, centroids.fit(none)).count() == 0

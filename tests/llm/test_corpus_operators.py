"""The corpus operators against brute-force versions, on small rows built here.

Texts, passages and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import (decontaminate, language, licenses, packing, quality, queries, repeats, secrets, set_join, shards,
                        token_counts, vectors)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, lang string, tokens string, shard string, row string"  # the last clash with inner names
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdeé") for _ in range(DRAW.randint(2, 6))) for _ in range(400)]


def prose(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, blanks, short and long texts, copies, near copies and a shared passage."""
    base, passage = prose(120, 1), prose(50, 2)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (3, 50, 119)]
    texts = [None, "", " \t\n", "One", "one two  three", " ".join(base), " ".join(base).upper(), *map(" ".join, near), " ".join(base),
             " ".join(prose(60, 3) + passage + prose(30, 4)), " ".join(passage + prose(200, 5)), " ".join(prose(9000, 6)),
             "a " * 80, "😀 " * 40 + "\r\n end", "x" * 5000]
    return texts


def words(text, lower=False):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found] if lower else found


def test_repeated_windows_are_removed(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(shards, "BUCKET_BYTES", 30_000)
    seen = {}
    for i, text in enumerate(odd_texts):
        w = words(text)
        for at in range(len(w) - 34):
            seen.setdefault(tuple(w[at:at + 35]), []).append((i, at))
    gone = {(i, at + k) for places in seen.values() if len(places) > 1 for i, at in places for k in range(35)}
    for r in repeats.remove_repeats(documents(spark, odd_texts)).collect():
        w = words(odd_texts[r.doc_id])
        assert r.kept == " ".join(x for k, x in enumerate(w) if (r.doc_id, k) not in gone)
        assert (r.n_words, r.n_removed) == (len(w), len(w) - len(r.kept.split()) if r.kept else len(w))


def test_texts_without_an_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 1000)
    docs = spark.createDataFrame([(None if i % 2 else i, "one text that many rows hold") for i in range(1000)], "doc_id int, text string")
    dealt = shards.deal(docs, "doc_id", "text")
    sizes = [r["count"] for r in dealt.texts.groupBy("shard").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 100


@pytest.mark.parametrize("cell", [5000, 2])
def test_similar_texts_are_linked(spark, odd_texts, monkeypatch, cell):
    monkeypatch.setattr(set_join, "CELL_TEXTS", cell)
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t, True)) else set() for t in odd_texts]
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_texts(documents(spark, odd_texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_tree_join_of_a_group_matches_all_pairs():
    draw = np.random.default_rng(2)
    base = draw.integers(1, 2**63, 60, dtype=np.uint64)
    sets = [np.unique(np.where(draw.random(60) < draw.choice([0.05, 0.15]), draw.integers(1, 2**63, 60, dtype=np.uint64), base)) for _ in range(150)]
    sizes = np.array([len(s) for s in sets])
    i, j = set_join.join_group(sets, sizes, np.arange(150), np.zeros(150, bool), 75)
    root = np.arange(150)
    pairs = [(a, b) for a in range(150) for b in range(a) if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 75 * (sizes[a] + sizes[b] - n)]
    assert {(max(a, b), min(a, b)) for a, b in zip(i.tolist(), j.tolist())} <= set(pairs)
    assert (vectors._roots(150, i, j) == vectors._roots(150, *np.array(pairs).T)).all() and len(set(root)) == 150


@pytest.mark.parametrize("limit", [16 << 20, 300])
def test_benchmark_passages_are_found(spark, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", limit)
    items = [(1, " ".join(prose(30, 11))), (2, "Short item here"), (3, None), (4, " "), (None, "no id"), (1, " ".join(prose(20, 12)))]
    shout = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(prose(30, 11)[5:25]))
    texts = [None, "", shout, "x short, ITEM; here y", "short item", " ".join(prose(50, 13) + prose(20, 12))]
    found = decontaminate.report(decontaminate.find_passages(
        documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"))).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans], r.contaminated) for r in found}
    assert got == {0: (0, 0, [], [], False), 1: (0, 0, [], [], False), 2: (20, 20, ["1"], [(0, 20)], True),
                   3: (5, 3, ["2"], [(1, 4)], True), 4: (2, 0, [], [], False), 5: (70, 20, ["1"], [(50, 70)], True)}


@pytest.mark.parametrize("limit", [16 << 20, 500])
def test_contamination_report_matches_all_windows(spark, tmp_path, monkeypatch, limit):
    """Made-up texts of few words, so that windows repeat, overlap and touch."""
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", limit)
    draw = random.Random(6)
    some = lambda n, words="abcdefghijklmnopqrstuvwxyz": [draw.choice(words) for _ in range(n)]
    items = {i: some(draw.choice([0, 1, 5, 13, 14, 40])) for i in range(60)}
    texts = []
    for _ in range(200):
        words = some(draw.choice([0, 3, 30, 400]))
        for _ in range(draw.choice([0, 1, 3])):
            item = items[draw.randrange(60)]
            words[(at := draw.randint(0, len(words))):at] = item[draw.choice([0, 0, 1]):]
        texts.append(words)
    shown = lambda words: "".join(w.upper() + draw.choice([" ", ", ", "\n"]) for w in words)
    documents(spark, [*map(shown, texts), None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = [(i, shown(words)) for i, words in items.items()] + [(60, None)]
    spark.createDataFrame(rows, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    windows = {(i, tuple(words[at:at + 13])) for i, words in items.items() if words for at in range(max(len(words) - 13, 0) + 1)}
    expected = set()
    for n, words in enumerate([*texts, []]):
        hit, met = set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    met.add(str(item))
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        expected.add((n, len(words), len(hit), len(met), digest, bool(hit) and 20 * len(hit) >= len(words)))
    got = queries.find_benchmark_passages(spark, str(tmp_path)).collect()
    assert {tuple(r)[:6] for r in got} == expected and len(got) == 201
    for r in got:
        assert sum(s.end - s.start for s in r.spans) == r.n_hit and all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_secrets_and_linked_parts(spark):
    key = "AKIA" + "X" * 16
    texts = [None, "", "token = 'abc'", "é password: hunter22", f"{key} {'aB3/' * 10} https://host.example/x", "aB3/" * 10, "0" * 24]
    found = secrets.find_secrets(documents(spark, texts))
    got = {r.doc_id: r.spans for r in secrets.report(found).collect()}
    assert got == {0: "", 1: "", 2: "", 3: "assign:2:20", 4: "access:0:20,key:21:61,endpoint:62:84", 5: "", 6: "hex:0:24"}
    masked = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts), found).collect()}
    assert masked[3] == "é [SECRET]" and masked[4] == "[SECRET] [SECRET] [SECRET]" and masked[0] is None and masked[5] == texts[5]


def test_secret_keys_in_environment_files(spark):
    access, key = "AKIA" + "Y" * 16, "aB3/" * 10  # made up for the test
    texts = [f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n", f"AWS_SECRET_ACCESS_KEY={key}"]
    found = secrets.find_secrets(documents(spark, texts))
    masked = {r.doc_id: r.text for r in secrets.redact(documents(spark, texts), found).collect()}
    assert masked == {0: "AWS_ACCESS_KEY_ID=[SECRET]\nAWS_SECRET_ACCESS_KEY=[SECRET]\n", 1: texts[1]}


def test_licences_in_other_spellings(spark):
    mit = dict(licenses.KNOWN_TEXTS[:1])["MIT"]
    texts = [None, "", "Copyright (c) 2020 Somebody\n" + mit.upper().replace(",", ""), "prose\nreleased under the MIT licence\nprose", mit + " more"]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.find_licenses(documents(spark, texts), licenses.known_digests(spark)).collect()}
    assert got == {0: (None, []), 1: (None, []), 2: ("MIT", []), 3: (None, ["MIT"]), 4: (None, [])}


def test_licences_after_many_words_of_a_title(spark):
    mit = dict(licenses.KNOWN_TEXTS[:1])["MIT"]
    texts = ["The " * 50_000, "MIT License\n" * 20_000 + mit, "License" + " 1" * 50_000 + "\n" + mit, "free\n" * 50_000 + "Released under the MIT License."]  # made up
    got = {r.doc_id: (r.license, r.notices) for r in licenses.find_licenses(documents(spark, texts), licenses.known_digests(spark)).collect()}
    assert got == {0: (None, []), 1: ("MIT", []), 2: ("MIT", []), 3: (None, ["MIT"])}


def test_licence_files_and_source_headers(spark):
    mit, folder = dict(licenses.KNOWN_TEXTS[:1])["MIT"], licenses.files("quarry.llm").joinpath("license_texts")
    bsd, apache = (folder.joinpath(f"{name}.txt").read_text("utf-8") for name in ("BSD-3-Clause", "Apache-2.0"))
    texts = {
        "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit: ("MIT", []),
        "The MIT License (MIT)\n" + mit: ("MIT", []),
        "BSD 3-Clause License\n\n" + re.sub(r"(?m)^\d\.", "*", bsd).replace("the copyright holder nor", "Some Body, Inc. nor"): ("BSD-3-Clause", []),
        apache.split("   END OF TERMS")[0]: ("Apache-2.0", []),
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': (None, ["Apache-2.0"]),
        "/* it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either "
        "version 3 of the License, or\n * (at your option) any later version. */ int x;": (None, ["GPL-3.0"]),
        "// SPDX-License-Identifier: MPL-2.0\nint x;": (None, ["MPL-2.0"]),
        "MIT License": (None, []),
    }
    docs = documents(spark, list(texts))
    got = {r.doc_id: (r.license, r.notices) for r in licenses.find_licenses(docs, licenses.known_digests(spark)).collect()}
    assert got == dict(enumerate(texts.values()))
    own = spark.createDataFrame([("Own", "You may read this.")], "license string, text string")  # made up for the test
    found = licenses.find_licenses(documents(spark, ["you may\nREAD this"]), licenses.known_digests(spark, own)).first()
    assert (found.license, found.notices) == ("Own", [])


def test_vectors_link_by_cosine(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(40, 16))
    x[20:] = x[:20] + draw.normal(size=(20, 16)) * draw.choice([0.05, 0.2, 0.5], (20, 1))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, [None] * 16, 0), (94, rows[0][1], None), (95, rows[0][1], 0)]
    unit = np.array([r[1] for r in rows[:40]] + [rows[0][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, labels = [*range(40), 95], np.array([*(i % 2 for i in range(40)), 0])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(41, dtype=bool)
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), recall=0.9999).collect()}
    assert got == {i: int(near[ids.index(i)].sum()) if i in ids else 0 for i, _, _ in rows}


def test_copies_of_vectors_and_close_pairs_at_the_default_recall(spark):
    draw = np.random.default_rng(4)
    normal = lambda *shape: (x := draw.normal(size=shape)) / np.linalg.norm(x, axis=-1, keepdims=True)
    x = normal(600, 32)
    aside = normal(600, 32)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = draw.uniform(0.932, 0.95, (600, 1))
    close = cosine * x + np.sqrt(1 - cosine ** 2) * aside
    all_of = np.concatenate([x, close, np.repeat(x[:1], 3000, 0), np.repeat(close[1:2], 5, 0)])  # the first vector is copied 3000 times
    ids = draw.permutation(len(all_of)).tolist()
    rows = [(i, v.tolist(), "same") for i, v in zip(ids, all_of)]
    df = spark.createDataFrame(rows + rows[:50] + [(i, None, None) for i in ids[:9]], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: r for r in vectors.link_vectors(df).collect()}
    assert len(got) == len(rows)
    found = 0
    for k in range(600):
        here = [ids[k], *({0: ids[1200:4200]}.get(k, []))]
        there = [ids[600 + k], *({1: ids[4200:]}.get(k, []))]
        linked = got[here[0]].n_links == len(here) + len(there) - 1
        found += linked
        for group in [here + there] if linked else [here, there]:
            assert {got[i].component_id for i in group} == {min(group)} and [i for i in group if got[i].kept] == [min(group)]
            assert {got[i].n_links for i in group} == {len(group) - 1}
    assert found >= 0.95 * 600


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_counts_and_pieces_match_the_libraries(spark, odd_texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    texts = [*odd_texts, "<s>a</s>  b\t\n", "▁ x", "<|endoftext|>it's 12", "ΑΣ Σ́", "中文字符" * 50,
             "ẄX. ÄB!! don't it's#& J̌ x̂. İstanbul, ǅ a.b ÷× ª, µ, straße. ÿ é. e.́"]
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    assert counts == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, places = Tokenizer.from_file(path), {}
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(a, len(ids[a:a + 4096]), zlib.crc32(ids[a:a + 4096].tobytes())) for a in range(0, len(ids), 4096)]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 4096


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_ids_of_words_seen_before():
    class LookedUp(dict):
        """Words that may be looked up but not gone through, which would take longer the more there are."""
        def __iter__(self):
            raise AssertionError("went through all words")

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["Été\nhouse*** HOUSE%%% a|b (so) it's x_ y\r\nz\u00a0w $5 `q` T\u0308 end<| |> l'eau @me a--", "house*** new, Σ İ ẞ-ß ~"]  # made up
    expected = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == expected
    encoder.known, encoder.before = {"": b""}, LookedUp(encoder.known)
    assert encoder.encode(texts[::-1]) == expected[::-1]


def test_plans_use_each_piece_once_with_little_padding():
    histogram = np.bincount(np.minimum(np.random.default_rng(0).lognormal(6, 1, 20000).astype(int) + 1, 4096), minlength=4097)
    places, sequences = packing.plan(histogram, 4096)
    assert (histogram * np.arange(4097)).sum() >= 0.999 * 4096 * sequences


def test_language_and_quality_on_held_out_texts(spark):
    plain = {"en": "the of and to in that was for with this", "de": "der die und von mit das nicht auf eine auch"}
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices(plain[lang].split(), k=30)) + ("" if good else " ###" * 30), lang, good)
            for i, (lang, good) in enumerate((draw.choice(["en", "de"]), draw.randint(0, 1)) for _ in range(300))]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !!")], "doc_id int, text string")
    test = df.where("doc_id >= 200").select("doc_id", "text").unionAll(odd)
    found = {r.doc_id: r.lang_pred for r in language.identify(test, language.fit(df.where("doc_id < 200"))).collect()}
    assert found == {i: lang for i, _, lang, _ in rows[200:]} | {-1: "und", -2: "und", -3: "und"}
    scored = {r.doc_id: r.predicted for r in quality.score(test, quality.fit(df.where("doc_id < 200"))).collect()}
    assert np.mean([scored[i] == good for i, _, _, good in rows[200:]]) > 0.95 and len(scored) == 103


def test_copies_of_a_text_are_thinned_for_training(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda rows, labels: len(rows))
    df = spark.createDataFrame([(i, f"text {i % 2}", i % 2) for i in range(2000)], "doc_id int, text string, quality int")
    assert 50 < quality.fit(df, training_texts=100) < 200


def test_every_labelled_language_is_learned(spark):
    draw = random.Random(4)
    own = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(w, k=40)), f"l{i}") for i, w in enumerate(own) for _ in range(2 if i < 250 else 1)],
                                 "doc_id int, text string, lang string")
    found = language.identify(docs, language.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: f"l{i}" for i in range(300)}


def test_texts_stay_when_no_language_is_known(spark):
    docs = documents(spark, ["some words", "12 !!", None, "é"])
    assert {r.doc_id for r in language.keep_identified(docs, language.fit(docs)).collect()} == {0, 3}


def test_neighbours_do_not_change_a_language(spark):
    labelled = spark.createDataFrame([("the of and to in that was", "en"), ("der die und von mit das nicht", "de"), ("à la é è", "fr")] * 3, "text string, lang string")
    model, texts = language.fit(labelled), ["a", "é", "x y", "der", "of"]
    alone = {t: language._predict(pa.array([t]), model) for t in texts}
    for before in ["", "der die das", "zzé"]:
        names, scores = language._predict(pa.array([x for t in texts for x in (before, t)] + [before]), model)
        for i, t in enumerate(texts):
            assert names[2 * i + 1] == alone[t][0][0] and scores[2 * i + 1] == pytest.approx(alone[t][1][0])


def test_unlabelled_documents_get_their_language(spark):
    docs = spark.createDataFrame([("the of and", "en"), ("der die und", "de"), ("the of", None), ("12", None), (None, "en")], "text string, lang string")
    assert {tuple(r) for r in language.keep_identified(docs, language.fit(docs)).collect()} == {
        ("the of and", "en"), ("der die und", "de"), ("the of", "en")}


def test_own_notices_in_any_words(spark):
    own = spark.createDataFrame([("PD", "Dedicated to the public domain."), ("Web", "https://www.host.example/terms")], "license string, text string")  # made up
    docs = documents(spark, ["prose\ndedicated to the PUBLIC domain\nprose", "a\n(http://host.example/terms)", "Dedicated to the public domain. More"])
    got = {r.doc_id: r.notices for r in licenses.find_licenses(docs, licenses.known_digests(spark, own)).collect()}
    assert got == {0: ["PD"], 1: ["Web"], 2: []}


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_whole_pipeline_with_clashing_columns(spark, tmp_path):
    item, prefix = " ".join(prose(60, 31)), "hash spans _hash _spans row_key doc key shard row number text_hash base".split()
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [" ".join(prose(80, 32)), " ".join(prose(80, 32)) + " x", item, "12", None, "password: hunter22 " + " ".join(prose(40, 33))]  # made up
    schema = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in prefix)
    rows = [(i, t, None if i else "en", 0, *prefix) for i, t in enumerate(texts)]
    for name, some in (("full", rows), ("none", [])):
        (tmp_path / name).mkdir()
        spark.createDataFrame(some, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(str(tmp_path / name / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "full" / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path / "full")).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns[:-1] == spark.createDataFrame([], schema).columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == [0, 5] and kept[5].text == texts[5].replace("password: hunter22", "[SECRET]") and kept[5].n_chars == len(kept[5].text)
    assert kept[5].lang == "en" and all(kept[5][c] == c for c in prefix)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()} == {0, 5}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_pipeline_stages_without_unique_ids(spark, tmp_path):
    item, copied, alone = (" ".join(prose(60, seed)) for seed in (21, 22, 23))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(7, copied), (7, copied), (None, copied), (3, copied + " end"), (None, item), (None, alone), (9, "12")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(3, copied + " end"), (None, alone)} and docs.count() == 2


def test_empty_tables(spark):
    none = documents(spark, [])
    model = language.fit(none)
    assert model.languages == [] and quality.fit(none.withColumnRenamed("lang", "quality")) is None
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for found in (language.identify(none, model), quality.score(none, None), repeats.remove_repeats(none), set_join.similar_texts(none),
                  decontaminate.find_passages(none, benchmark), secrets.report(secrets.find_secrets(none)),
                  licenses.find_licenses(none, licenses.known_digests(spark)),
                  vectors.link_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>, label int"))):
        assert found.count() == 0
    if TOKENIZERS:
        assert packing.pack_documents(none, os.path.join(TOKENIZERS, "word_bpe_49k.json")).count() == 0

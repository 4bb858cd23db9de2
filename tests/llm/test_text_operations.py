"""Text operations on small tables with nulls, empty texts, repeated rows and clashing column names."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from waybill.llm import byte_pairs, contamination, languages, licences, near_copies, passages, quality, repeats, toxicity, vectors
from waybill.llm.words import shingles, split_words

SCHEMA = "doc_id long, text string, start long, class_id string"


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a passage shared by three documents, near copies, and odd rows."""
    rng = random.Random(3)
    shared = _prose(rng, 70)
    long = _prose(rng, 400)
    edited = long.split()
    edited[200] = "changed"
    rows = {k: _prose(rng, 120) for k in range(10)}
    rows |= {3: f"{rows[3]} {shared}", 5: f"{shared} {rows[5]}", 8: f"{rows[8]} {shared} {rows[2][:30]}"}
    rows |= {11: long, 12: " ".join(edited), 13: long, 14: "", 15: None, 16: "é 😀\n\n don't", 17: "a"}
    return list(rows.items()) + [(None, shared), (17, "a")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_and_shingles():
    column = pa.array(["One two, ONE", None, "a b c d e f", "a b c d e f"])
    words = split_words(column)
    assert np.diff(words.first).tolist() == [3, 0, 6, 6]
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]
    hashes, first = shingles(words, 5)
    assert np.diff(first).tolist() == [1, 0, 2, 2] and hashes[1:3].tolist() == hashes[3:5].tolist()


def test_tokens_round_trip(docs, empty, texts):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b"abc": 258}
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    want = sorted((str(k), np.array(own.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for k, t in texts)
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in found) == want
    assert byte_pairs.encode_texts(empty, ranks).count() == 0


def test_repeats_match_brute_force(docs, empty, texts):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in repeats.without_repeats(docs).collect()}
    first = {}
    for k, t in sorted((x for x in texts if x[0] is not None), key=lambda x: x[0]):
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], k) < k:
                gone[p : p + 50] = [True] * 50
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert got[k] == (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).digest())
    assert repeats.without_repeats(empty).count() == 0


def test_few_anchors_pass_for_shared_by_chance(spark):
    rng = random.Random(4)
    rows = list(enumerate([_prose(rng, 2000) for _ in range(4)] * 2))
    bitmap = repeats._shared_anchors(spark.createDataFrame(rows, "doc_id long, text string"), 50)
    slots = np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    # Other anchors fall on a taken slot least often if slots are taken evenly.
    counts = np.bincount(slots * 8 // (8 * bitmap.nbytes), minlength=8)
    assert len(slots) > 1000 and counts.min() > len(slots) / 12


def test_bitmap_of_anchors_grows_with_the_texts():
    assert [repeats._bitmap_bits(n) for n in (0, 10**9, 5 * 10**9, 10**12)] == [27, 27, 30, 30]


def test_text_around_anchors_travels_compressed():
    n, reach = 100_000, 30
    place = np.arange(n) << 16 | 3 << 8 | 9
    columns = [np.arange(n) * 0x9E3779B97F4A7C1 % (1 << 62), np.arange(n) // 100, place]
    # Made up for this test.
    text = np.frombuffer(b"a line of words that stands in many texts, " * n, np.uint8)[: n * 36]
    packed = repeats._packed([(*columns, text)], reach)
    assert packed.nbytes < (24 * n + len(text)) / 2
    found, data, opens = repeats._unpacked(pa.Table.from_batches([packed]), reach)
    assert {(*row, data[o : o + 36].tobytes()) for *row, o in zip(*found.tolist(), opens)} == {(*row, text[k * 36 : k * 36 + 36].tobytes()) for k, row in enumerate(zip(*(c.tolist() for c in columns)))}


def test_near_copies(docs, empty):
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_copies.near_copy_classes(docs).collect()}
    assert [got[k] for k in (11, 12, 13)] == [(11, 3)] * 3
    assert all(got[k] == (k, 1) for k in (*range(10), 14, 15, 16, 17)) and got[None] == (None, 0)
    assert near_copies.near_copy_classes(empty).count() == 0


def test_near_copies_among_many_texts_on_one_template(spark):
    rng = random.Random(8)
    template, rows = _prose(rng, 200).split(), []
    for k in range(200):
        at = rng.randrange(180)
        text = template[:at] + _prose(rng, 20).split() + template[at + 20 :]
        twin = [f"{w}{k}" if n in (30, 90, 150) else w for n, w in enumerate(text)]
        rows += [(k, " ".join(text)), (1000 + k, " ".join(twin))]
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [k for k in range(200) if found[k] != found[1000 + k]] == []


def test_every_link_of_a_large_group_counts_once(spark, monkeypatch):
    """Texts that each differ from a common one by a word; also where a group is compared in several tiles."""
    rng = random.Random(5)
    base = _prose(rng, 150).split()
    rows = [(k, " ".join([*base[: 2 * k], f"own{k}", *base[2 * k + 1 :]])) for k in range(60)]
    rows += [(100 + k, rows[k][1]) for k in range(5)] + rows[:3]
    sets = {k: {tuple(t.split()[n : n + 5]) for n in range(146)} for k, t in rows}
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    expected = {k: sum(near(own, other) for j, other in sets.items() if j != k) for k, own in sets.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for tile in (2048, 20):
        monkeypatch.setattr(near_copies, "TILE_TEXTS", tile)
        found = near_copies.near_copy_classes(docs).collect()
        assert {r.doc_id: r.n_links for r in found} == expected
        assert {(r.class_id, r.class_size) for r in found} == {(0, 65)}


def test_repeated_passages_are_cut(docs, empty, texts):
    found = passages.repeated_passages(docs)
    spans = {(r.doc_id, r.source_id) for r in found.collect()}
    assert spans == {(5, 3), (8, 3), (12, 11), (13, 11)}
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect() if r.doc_id is not None}
    source = dict(texts)
    assert all(left[k] == source[k] for k in left if k not in (5, 8, 12, 13)) and left[13] == ""
    assert len(left[5].split()) == 120 and passages.repeated_passages(empty).count() == 0


def test_a_passage_at_the_start_of_its_source_is_found_whole():
    other = np.arange(300, dtype=np.uint64)
    own = np.concatenate([np.arange(1000, 1009, dtype=np.uint64), other[:100]])
    assert passages.aligned_passages(own, other, [-10, -9], 46, 0.8) == [(9, 109, 0)]


def test_passages_are_found_though_their_lines_stand_alone_earlier(spark):
    rng, rows = random.Random(5), []
    for k in range(100):
        passage = _prose(rng, 60).split()
        rows += [(10 * k + n, f"{_prose(rng, 60)} {' '.join(passage[20 * n : 20 * n + 20])} {_prose(rng, 60)}") for n in range(3)]
        rows += [(10 * k + n, f"{_prose(rng, 30)} {' '.join(passage)} {_prose(rng, 30)}") for n in (3, 4)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted({(r.doc_id, r.source_id) for r in found.collect()}) == [(10 * k + 4, 10 * k + 3) for k in range(100)]


def test_a_passage_of_very_many_documents_is_split_over_tasks(spark):
    rng = random.Random(6)
    passage = _prose(rng, 55)
    docs = spark.createDataFrame([(k, f"{_prose(rng, 5)} {passage} {_prose(rng, 5)}") for k in range(3000)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = passages.repeated_passages(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id for r in found} == set(range(1, 3000)) and all(r.source_id < r.doc_id for r in found)


def test_contamination(spark, docs, empty, texts):
    leak = dict(texts)[4].split()[20:60]
    edited = [*leak[:12], "other", *leak[13:30], "more", *leak[30:]]
    bench = spark.createDataFrame([(1, " ".join(edited)), (2, _prose(random.Random(99), 40)), (3, None), (None, "a b c d")], "item_id long, text string")
    (row,) = contamination.contaminated_passages(docs, bench).collect()
    assert (row.doc_id, row.item_id) == (4, 1) and 0.8 < row.score < 1
    assert dict(texts)[4][row.start : row.end] == " ".join(leak)
    assert contamination.contaminated_passages(empty, bench).count() == 0


def test_contamination_finds_an_edited_copy_beside_a_whole_one(spark):
    item = _prose(random.Random(21), 60).split()
    edited = [f"{w}x" if k % 6 == 5 else w for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in contamination.contaminated_passages(docs, bench).collect()}
    assert found.keys() == {1, 2} and found[1] == 1 and 0.6 < found[2] < 0.7


def test_licences(spark, empty):
    rows = [(1, "Some text. Released under the MIT\nLicense. More."), (2, "the mit licence of nothing"), (3, None), (4, ""), (5, "x\nLicensed under the Apache License, Version 2.0.\ny")]
    found = licences.licence_statements(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.licences for r in found.collect()} == {1: ["MIT"], 5: ["Apache-2.0"]}
    assert licences.licence_statements(empty).count() == 0


# Standard notices of the licences; holders and years are made up for the test.
BSD = """Copyright (c) 2020, Example Works
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
GNU = """# This {0} is free software{1} you can redistribute it and/or modify
# it under the terms of the GNU {2} as published by
# the Free Software Foundation{3} either version {4} of the License, or
# (at your option) any later version.
#
# This {0} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {2} for more details."""
CC = 'This work is licensed under a <a rel="license" href="http://creativecommons.org/licenses/{}/4.0/">Creative Commons {} 4.0 International License</a>.'
NOTICES = [
    ("MIT", "This project is released under the MIT License."),
    ("MIT", """Copyright (c) 2020 Example Works

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
    ("GPL", "The tool is available under the GNU General Public License."),
    ("GPL-2.0", GNU.format("program", ";", "General Public License", ";", "2")),
    ("GPL-3.0", GNU.format("program", ":", "General Public License", ",", "3")),
    ("GPL-3.0", "Available under GPLv3."),
    ("LGPL-2.0", GNU.format("library", ";", "Library General Public License", ";", "2")),
    ("LGPL-2.1", GNU.format("library", ";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0", GNU.format("program", ":", "Lesser General Public License", ",", "3")),
    ("AGPL-3.0", GNU.format("program", ":", "Affero General Public License", ",", "3")),
    ("BSD-2-Clause", BSD + AS_IS),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", f"""{BSD}3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
{AS_IS}"""),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-1.0", """All rights reserved. This program and the accompanying materials
are made available under the terms of the Eclipse Public License v1.0
which accompanies this distribution."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the
terms of the Eclipse Public License v. 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0."""),
    ("CC-BY-4.0", CC.format("by", "Attribution")),
    ("CC-BY-SA-4.0", CC.format("by-sa", "Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CC.format("by-nc", "Attribution-NonCommercial")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def test_standard_notices_of_all_licences(spark):
    denials = ["This text is not licensed under the MIT License.", "It isn't released under the GPL."]
    rows = list(enumerate([text for _, text in NOTICES] + denials))
    found = {r.doc_id: r.licences for r in licences.licence_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: [licence] for k, (licence, _) in enumerate(NOTICES)}
    assert {licence for licence, _ in NOTICES} == {licence for licence, _ in licences.RULES}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    cells = rng.integers(-40, 40, (700, 20)).astype(float)
    cells[5] = cells[6]
    rows = [(k, v.tolist()) for k, v in enumerate(cells)] + [(900, None), (None, cells[0].tolist()), (3, cells[3].tolist())]
    vec = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in vectors.top_k(vec, vec.vec_id % 50 == 0, 7).collect())
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(s), k) for k, s in enumerate(cells @ cells[q]) if k != q)[:7]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert got == want


def test_classifiers_on_made_up_labels(docs, texts):
    """Insults and junk here are invented for the test."""
    rng = random.Random(1)
    clean = [_prose(rng, 60) for _ in range(150)]
    rude = [f"{_prose(rng, 30)} blockhead {_prose(rng, 20)} numbskull" for _ in range(40)]
    field = toxicity.train(pa.array(clean + rude), np.array([0] * 150 + [1] * 40))
    scores, _ = toxicity._scores(field, split_words(pa.array(["you blockhead", clean[0], "", None])))
    for text in ("hello", "", None):
        words = split_words(pa.array([text], pa.string()))
        alone, p = toxicity._scores(field, words)
        assert not len(toxicity._spans(p, words, 0.5)[0])
        assert len(alone) == 1 and alone[0] < 0.5 and len(p) == (text == "hello")
    assert scores[0] > 0.3 > scores[1] and scores[2] == scores[3] == 0
    junk = [" ".join(w + "%%%" for w in _prose(rng, 60).split()) for _ in range(60)]
    net = quality.train(pa.array(clean[:60] + junk), np.array([1] * 60 + [0] * 60, np.float32))
    good, bad = quality.score_texts(net, pa.array([clean[100], junk[0] + junk[1]]))
    assert good > 0.5 > bad
    assert quality.score_quality(docs, net).where("score between 0 and 1").count() == len(texts)
    model = languages.train(pa.array(["the cat and the dog"] * 9 + ["der Hund und die Katze"] * 9), ["en"] * 9 + ["de"] * 9)
    said = {r.doc_id: r.lang_pred for r in languages.classify(docs, model).collect()}
    assert said[14] == said[15] == "und" and said[1] in ("de", "en")

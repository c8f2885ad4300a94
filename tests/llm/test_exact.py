"""Operators with one right answer, against brute force or an exact round trip."""

import hashlib
import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeweave.llm import bpe, contamination, licences, simhash, topk, warc
from citeweave.session import table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _archived(pages):
    equal = defaultdict(list)
    for k, text in pages:
        equal[(text or "").encode()].append(k)
    for k, text in pages:
        data = (text or "").encode()
        first = max(equal[data]) if len(data) >= 1000 else k
        yield k, len(data), hashlib.sha1(data).hexdigest(), "response" if first == k else "revisit", None if first == k else first


def test_archives_round_trip(spark, tmp_path):
    """Payloads that hold record separators, equal payloads, nulls and odd addresses come back whole."""
    evil = "x" * 990 + "\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1."
    texts = [evil, None, "", evil, "short", "short", "é" * 600, "é" * 600, "\r\nWARC/1.", "WARC/1.1\r\n", "a" * 300_000 + "\r\nWARC/1.1\r\n", evil]
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a/\r\n{k}", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    pages.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))
    assert {tuple(r) for r in warc.archived_pages(spark, str(tmp_path)).collect()} == set(_archived(list(enumerate(texts))))
    warc.write_archives(pages, str(tmp_path / "archives"))
    read = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert bytes(read["urn:capture:11"].payload).decode() == evil and bytes(read["urn:capture:0"].payload) == b""
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_long_texts_take_time_in_proportion(spark, tmp_path):
    """A payload full of record signs, and a text of white space: both long enough to notice if time grew with the square."""
    signs = "\r\nWARC/1.1\r\n" * 400_000
    pages = spark.createDataFrame([(1, "http://a/", signs)], "page_id long, url string, html string")
    started = time.monotonic()
    warc.write_archives(pages, str(tmp_path / "archives"))
    assert bytes(warc.read_archives(spark, str(tmp_path / "archives")).first().payload).decode() == signs
    blanks = spark.createDataFrame([(1, "MIT License" + " " * 400_000 + "\n" + " " * 400_000 + "Licensed under the MIT License.")], "doc_id long, text string")
    assert licences.recognise(blanks).first().licences == ["MIT"]
    assert time.monotonic() - started < 60


def test_archives_keep_every_payload_of_a_page_id(spark, tmp_path):
    """A page captured twice, once as a copy of another page, keeps its own payload."""
    shared, own = "a" * 2_000, "b" * 2_000
    pages = spark.createDataFrame([(1, "http://a/", shared), (1, "http://a/", own), (2, "http://b/", shared)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    records = warc.read_archives(spark, str(tmp_path / "archives")).collect()
    assert sorted((r.record_id, r.record_type, bytes(r.payload).decode()) for r in records) == [
        ("urn:capture:1", "response", own),
        ("urn:capture:1", "revisit", ""),
        ("urn:capture:2", "response", shared),
    ]


def _components(marks, distance):
    """Smallest doc_id reachable over fingerprints within ``distance`` bits, by comparing all of them."""
    bits = np.array(sorted(set(marks.values())), dtype=np.uint64)
    parent = list(range(len(bits)))

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i in range(len(bits)):
        for j in np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= distance):
            parent[find(int(j) + i + 1)] = find(i)
    at = {int(b): k for k, b in enumerate(bits)}
    least = {}
    for doc, b in marks.items():
        least[find(at[b])] = min(doc, least.get(find(at[b]), doc))
    return {doc: least[find(at[b])] for doc, b in marks.items()}


def test_near_duplicates(spark, folder):
    rows = simhash.document_copies(spark, folder).collect()
    marks = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert {r.doc_id: r.component_id for r in rows} == _components(marks, 2)


@pytest.mark.parametrize("distance", [0, 2, 3])
@pytest.mark.parametrize("crowd", [1, 64])
def test_close_fingerprints_with_and_without_crowds(spark, distance, crowd):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(30)} | {0, 1, (1 << 64) - 1}
    marks = {k: b for k, b in enumerate(sorted(bits))}
    classes = spark.createDataFrame([(k, b - (1 << 64) if b >> 63 else b) for k, b in marks.items()], "rep long, bits long")
    links = [tuple(r) for r in simhash.close_pairs(classes, distance, crowd).collect()]
    assert all((marks[a] ^ marks[b]).bit_count() <= distance for a, b in links)
    least = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if max(least[a], least[b]) != low:
                least[a] = least[b] = low
                changed = True
    assert least == _components(marks, distance)


def test_fingerprint_of_short_texts():
    import xxhash

    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One TWO") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint("a b c") == simhash.fingerprint("a\tB\n c ")


def test_top_k(spark, folder):
    rows = spark.read.parquet(table_path(folder, "embeddings")).collect()
    vectors = {r.vec_id: [int(np.floor(1024 * float(x))) for x in r.embedding] for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    want = set()
    for q in (k for k in vectors if k % 100 == 0):
        scores = matrix @ np.array(vectors[q])
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:10]
        want |= {(q, n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(order)}
    assert {tuple(r) for r in topk.nearest_embeddings(spark, folder).collect()} == want


def test_top_k_ties_and_small_tables(spark):
    """Equal scores go to smaller ids across shards; few candidates give few rows; nulls take no part."""
    rows = [(k, [1, k % 3]) for k in range(50)] + [(100, None), (None, [9, 9])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(vectors, vectors.where("vec_id IN (3, 7)"), k=4, shard_rows=5, block_rows=1, pilot_rows=8).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: (r.query_id, r.rank))] == [0, 1, 2, 4, 2, 5, 8, 11]
    few = topk.top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(few, key=lambda r: r.rank)] == [(1, 1), (2, 2)]
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_sends_queries_to_few_regions(spark, monkeypatch):
    """Clustered vectors, a third of them equal: most pairs of region and query are never sent, and results stay exact."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(40, 16)) * 1_000
    matrix = np.floor(middles[rng.integers(0, 40, 6_000)] + rng.normal(size=(6_000, 16)) * 20).astype(int)
    matrix[::3] = matrix[0]
    vectors = spark.createDataFrame([(k, v) for k, v in enumerate(matrix.tolist())], "vec_id long, vector array<long>").cache()
    sent = []
    plain = topk.send
    monkeypatch.setattr(topk, "send", lambda *a: sent.append((plain(*a), len(a[1].radii))) or sent[-1][0])
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 1"), k=5, shard_rows=100, block_rows=50, pilot_rows=500).collect()
    want = set()
    for q in range(1, 6_000, 10):
        scores = matrix @ matrix[q]
        scores[q] = -(1 << 62)
        want |= {(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(np.lexsort((np.arange(6_000), -scores))[:5])}
    assert {tuple(r) for r in found} == want
    assert sent[0][1] >= 30 and sent[0][0].select("block").distinct().count() >= 10
    assert sum(rows.count() for rows, _ in sent) < 0.2 * sent[0][1] * 600


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.Tokenizer.load(path), Tokenizer.from_file(path)


def test_tokens_equal_those_of_the_merges(tokenizers):
    mine, theirs = tokenizers
    rng = random.Random(3)
    texts = ["", "a" * 3000, "x<|endoftext|> y", " <|endoftext|>", "\n\n  \t x ", "don't WE'LL", "日本語 😀😀", "\x00　 a", "12 345"]
    texts += ["".join(rng.choice("aetion srh,.'\n 12é日😀") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        assert mine.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert mine.decode(mine.encode(text)).decode() == text


def test_document_tokens(spark, folder, tokenizers):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(table_path(folder, "documents")).collect()}
    for r in bpe.document_tokens(spark, folder).collect():
        ids = tokenizers[1].encode(docs[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()


def test_benchmark_leaks(spark, folder):
    """Items that stand in a document word for word are found, and nothing else in these tables."""
    def words(text):
        return b" " + b" ".join(contamination.words_of(text)) + b" "

    items = [(r.item_id, words(r.text)) for r in spark.read.parquet(table_path(folder, "benchmark")).collect() if r.text]
    want = set()
    for r in spark.read.parquet(table_path(folder, "documents")).collect():
        text = words(r.text)
        want |= {(r.doc_id, k) for k, item in items if item in text}
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(spark, folder).collect()} == want


def test_retrieval_skips_nothing():
    """Block-max retrieval finds what scoring every item finds, at several thresholds and block sizes."""
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(25)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(2, 12))), "") for k in range(200)]
    for block in (1, 4, 64):
        index = contamination.ItemIndex(items, block=block)
        for _ in range(60):
            terms = sorted(rng.sample(range(len(index.terms)), 30))
            scores = defaultdict(float)
            for t in terms:
                for item, weight in zip(index.terms[t].items, index.terms[t].weights):
                    scores[item] += weight
            for index.threshold in (0.05, 0.3, 0.6):
                assert {k for k, _ in index.retrieve(terms)} == {k for k, s in scores.items() if s >= index.threshold - 1e-9}


def test_leaks_need_question_and_answer(spark):
    question, answer = "which of these rivers flows north through nine countries", "the long white river"
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (None, "a b", "c")], "item_id long, question string, answer string")
    texts = [question + " " + answer, question, None, "", "filler " * 5_000 + question.upper() + ", " + answer + " filler" * 5_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leaks(docs, items).collect()} == {(0, 1), (4, 1)}
    assert {r.doc_id for r in contamination.drop_leaks(docs, items).collect()} == {1, 2, 3}
    assert contamination.leaks(docs, items.limit(0)).count() == 0


def test_one_changed_word_hides_no_leak(spark, folder):
    """Every benchmark item is found with any one word replaced, and with enough of it before a missing last sentence."""
    items = contamination.split_items(spark.read.parquet(table_path(folder, "benchmark"))).collect()
    index = contamination.ItemIndex([tuple(r) for r in items], need_answer=False)
    for r in items:
        question, answer = contamination.words_of(r.question), contamination.words_of(r.answer)
        words = [w.decode() for w in question + answer]
        edits = [" ".join([*words[:k], "replaced", *words[k + 1 :]]) for k in range(len(words))] if len(words) >= 11 else []
        if len(words) >= 11 and len(answer) < len(words) / 6:
            edits.append(r.question)
        assert all(r.item_id in {leak[0] for leak in index.leaks(text)} for text in edits)


def test_lightly_edited_items_are_found(spark, folder):
    """Two words changed, added or left out anywhere in a benchmark item of fifteen words or more hide no leak."""
    rng = random.Random(4)
    items = contamination.split_items(spark.read.parquet(table_path(folder, "benchmark"))).collect()
    index = contamination.ItemIndex([tuple(r) for r in items], need_answer=False)
    for r in items:
        for edit in (["other"], ["other", "{}"], []):
            words = [w.decode() for w in contamination.words_of(r.question) + contamination.words_of(r.answer)]
            if len(words) < 15:
                continue
            for k in sorted(rng.sample(range(len(words)), 2), reverse=True):
                words[k : k + 1] = [w.format(words[k]) for w in edit]
            text = " ".join(["filler"] * rng.randint(0, 300) + words + ["filler"] * 100)
            assert r.item_id in {leak[0] for leak in index.leaks(text)}


def test_aligned_share_counts_the_fewest_changes():
    rng = random.Random(6)

    def changes(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
            last = row
        return last[-1]

    for _ in range(200):
        item, passage = ([rng.randint(0, 3) for _ in range(rng.randint(low, 7))] for low in (1, 0))
        fewest = min(changes(item, passage[i:j]) for i in range(len(passage) + 1) for j in range(i, len(passage) + 1))
        assert contamination.aligned_share(np.array(item), np.array(passage, dtype=int)) == 1 - fewest / len(item)


def test_groups_of_items_are_loaded_one_by_one(spark):
    """Groups are fetched in turn and together give all leaks."""
    items = spark.createDataFrame([(k, " ".join(f"w{k}x{n}" for n in range(12)), "") for k in range(12)], "item_id long, question string, answer string")
    docs = items.selectExpr("item_id AS doc_id", "IF(item_id < 9, question, 'nothing of it') AS text")
    groups, parts = contamination.item_groups(items, 3)
    assert groups == 4 and iter(parts) is parts and sum(map(len, parts)) == 12
    found = contamination.leaks(docs, items, group_items=3).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(9)]
    assert sorted(r.doc_id for r in contamination.drop_leaks(docs, items, group_items=3).collect()) == [9, 10, 11]


def test_known_answers_must_be_there_but_for_a_word():
    question = " ".join(f"word{k}" for k in range(40))
    index = contamination.ItemIndex([(1, question, "long white river")])
    found = [bool(index.leaks(f"{question} {answer}")) for answer in ("long white river", "long grey river", "", "no idea")]
    assert found == [True, True, False, False]


def test_licences(spark):
    """Notices in one line, wrapped notices, precedence of longer rules, and silent texts."""
    wrapped = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
    source = "Redistributions of source code must retain the above copyright notice,\nthis list of conditions and the following disclaimer."
    binary = (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
    )
    texts = {
        1: "no full stop here\nReleased under the MIT License.\nmore",
        2: "\n".join([wrapped, source, binary]),
        3: "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
        4: "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3.",
        5: "The licence was lost.",
        6: None,
        7: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.recognise(docs).collect()}
    assert found == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["Apache-2.0"], 4: ["GPL-3.0-only", "CC-BY-NC-4.0"], 5: [], 6: [], 7: []}


GNU_NOTICE = """
    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{1} either version {2} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
"""


def _recognised(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in licences.recognise(docs).orderBy("doc_id").collect()]


def test_notices_with_punctuation_inside(spark):
    """The GNU and Mozilla notices as their licences word them, with colons, semicolons and "v. 2.0" inside."""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    marks = [(":", ",", 3), (";", ";", 2), (";", ",", 2), (",", ";", 3)]
    found = _recognised(spark, [mozilla, *(GNU_NOTICE.format(*m) for m in marks)])
    assert found == [["MPL-2.0"], *([f"GPL-{v}.0-or-later"] for _, _, v in marks)]


MIT_FILE = """The MIT License (MIT)

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""

BSD_FILE = """BSD 3-Clause License

Copyright (c) 2020, Example Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_whole_licence_files(spark):
    """Wrapped files with a title and a copyright line, also as comments, without blank lines and with a company's name."""
    tight = MIT_FILE.replace("\n\n", "\n")
    comment = "".join(f" * {line}\n" for line in BSD_FILE.splitlines())
    company = BSD_FILE.replace("the copyright holder nor", "Example Inc. nor")
    two = BSD_FILE[: BSD_FILE.index("3. Neither")]
    found = _recognised(spark, [MIT_FILE, MIT_FILE.replace("\n", "\r\n"), tight, BSD_FILE, comment, company, two])
    assert found == [["MIT"]] * 3 + [["BSD-3-Clause"]] * 3 + [["BSD-2-Clause"]]


def test_short_statements(spark):
    """Usual subjects, verbs, names and versions; statements that deny or leave open a licence give none."""
    stated = {
        "This software is licensed under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "The library is distributed under the terms of the Apache Licence, version 2.0.": ["Apache-2.0"],
        "This program is released under the GNU GPL v3 or any later version.": ["GPL-3.0-or-later"],
        "Distributed under GPLv2+.": ["GPL-2.0-or-later"],
        "This file is available under version 2.1 of the GNU Lesser General Public License.": ["LGPL-2.1-only"],
        "// SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0-only"],
        "name: example\nLicense: ISC\nversion: 2": ["ISC"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License; additional terms may apply.": ["CC-BY-SA-4.0"],
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at\nhttps://a/": ["EPL-2.0"],
        "This software is not licensed under the MIT License.": [],
        "This software is licensed under terms to be agreed.": [],
    }
    assert dict(zip(stated, _recognised(spark, list(stated)))) == stated


def test_openings_and_notices_of_other_licences(spark):
    lesser = GNU_NOTICE.replace("General", "Lesser General").replace("program", "library")
    texts = {
        lesser.format(";", ";", "2.1"): ["LGPL-2.1-or-later"],
        GNU_NOTICE.replace("General", "Affero General").format(":", ",", 3): ["AGPL-3.0-or-later"],
        "  The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.\n" + GNU_NOTICE.format(":", ",", 3): ["GPL-3.0-only"],
        """      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.""": ["Apache-2.0"],
        """ISC License

Copyright (c) 2020 Example Authors

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": ["ISC"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy": ["Unlicense"],
        "Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED": ["EPL-2.0"],
    }
    assert dict(zip(texts, _recognised(spark, list(texts)))) == texts


def test_every_known_sentence_and_rule_is_reachable(spark):
    """Each sentence finds its own identifier, and each identifier is part of a rule."""
    forms = [(name, f"released {form}" if form.startswith("under ") else form) for name, known in licences.SENTENCES.items() for form in known]
    assert len({form for _, form in forms}) == len(forms)
    docs = spark.createDataFrame(forms, "name string, text string")
    found = docs.select("name", "text", licences._identifiers(F.col("text"), licences._SENTENCE_END, licences.SENTENCES).alias("found"))
    assert [tuple(r) for r in found.where("trim(found) != name").collect()] == []
    assert {part for _, parts in licences.RULES for part in parts} == set(licences.SENTENCES)


def test_licences_run_without_python(spark, folder):
    plan = licences.document_licences(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    stated = spark.read.parquet(table_path(folder, "documents")).where(F.col("text").contains("Released under the MIT License."))
    named = licences.document_licences(spark, folder).where(F.array_contains("licences", "MIT"))
    assert {r.doc_id for r in named.collect()} == {r.doc_id for r in stated.collect()}

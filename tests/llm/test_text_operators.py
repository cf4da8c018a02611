"""Every text operator on small rows with nulls, empties, ties, repeated rows and clashing column names."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from patent_spark.llm import (
    benchmark_passages, licences, line_chunks, personal_data, repeated_windows, sequence_packing, similar_documents,
    text_quality, toxicity, url_filter,
)
from patent_spark.llm.words import WordHasher, window_hashes

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORD_VOCABULARY = os.path.join(VOCABULARIES, "word_bpe_49k.json")
# Names that the operators might use themselves.
CLASHING = "doc_id long, text string, lang string, digest long, node long, token string, chunk string, place int, gone string, hash long, key string, row string, kept_id long"


def _prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("aeiounrst", k=chosen.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    # texts made up for the test
    base = _prose(1, 200)
    words = base.split()
    texts = [base, base, " ".join([*words[:100], "changed", *words[101:]]), None, "", " \n\t", "One", "a b c", _prose(2, 300) + " " + base,
             "line one\nline two\nline three\nline four\n" * 3, "x" * 50_000, _prose(3, 20_000), "é 𝒳 a@b.co +1 (017) 555-7713", base.upper()]
    rows = [(k, text, "en", 1, 2, "t", "c", 3, "g", 4, "k", "r", 5) for k, text in enumerate(texts)]
    rows += [rows[0], (None, base, None, *rows[0][3:])]
    return spark.createDataFrame(rows, CLASHING)


def _operators(spark):
    items = spark.createDataFrame([("q1", " ".join(_prose(1, 200).split()[20:60])), ("q1", None), ("q2", "")], "item_id string, text string")
    labels = spark.createDataFrame([(0, 0), (8, 1), (8, None), (None, 1)], "doc_id long, toxic int")
    return {
        "personal data": personal_data.find_personal_data,
        "licences": licences.scan_licences,
        "line chunks": line_chunks.remove_repeated_chunks,
        "quality": lambda docs: text_quality.judge_quality(docs, VOCABULARIES),
        "similar": similar_documents.similar_groups,
        "windows": repeated_windows.remove_repeated_windows,
        "toxicity": lambda docs: toxicity.score(docs, toxicity.fit(docs, labels)),
        "benchmark": lambda docs: benchmark_passages.find_passages(docs, items),
    }


@pytest.mark.parametrize("name", ["personal data", "licences", "line chunks", "quality", "similar", "windows", "toxicity", "benchmark"])
def test_odd_rows_give_one_row_each(spark, odd_docs, name):
    operator = _operators(spark)[name]
    rows = operator(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row.doc_id for row in odd_docs.select("doc_id").collect())
    first, again = [row for row in rows if row.doc_id == 0]
    assert first == again
    assert operator(odd_docs.limit(0)).collect() == []


def test_word_and_window_hashes_follow_the_words():
    words = WordHasher()
    text = " one two  three\none two three\t".encode()
    hashes = words(text)
    assert len(hashes) == 6 and list(hashes[:3]) == list(hashes[3:]) and len(set(hashes)) == 3
    windows = window_hashes(hashes, 3)
    assert windows[0] == windows[3] and len(set(windows)) == 3
    assert len(words(b"")) == 0 and len(window_hashes(hashes, 7)) == 0


def test_similar_groups_match_all_pairs(spark):
    chosen = random.Random(5)
    texts = []
    for k in range(40):
        words = _prose(k // 4, 60 + 10 * (k % 3)).split()
        for _ in range(chosen.randint(0, 5)):
            words[chosen.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (text.split() for text in texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(docs).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in range(len(texts))}
    assert 1 < len(set(root)) < len(texts)


def test_slices_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "GROUP_SHINGLES", 400)
    words = _prose(9, 100).split()
    docs = spark.createDataFrame([(k, " ".join([*words[:k], f"own{k}", *words[k + 1:]])) for k in range(30)], "doc_id long, text string")
    assert {r.component_id for r in similar_documents.similar_groups(docs).collect()} == {0}


def test_repeated_windows_match_brute_force(spark):
    shared, texts = _prose(1, 30), []
    for k in range(12):
        texts.append(f"{_prose(50 + k, 15)} {shared if k % 3 else _prose(90 + k, 9)} {_prose(70 + k // 2, 12)}")
    first: dict = {}
    for k, words in enumerate(map(str.split, texts)):
        for i in range(len(words) - 9):
            first.setdefault(tuple(words[i:i + 10]), k)
    for row in repeated_windows.remove_repeated_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=10).collect():
        words = texts[row.doc_id].split()
        gone = {j for i in range(len(words) - 9) if first[tuple(words[i:i + 10])] < row.doc_id for j in range(i, i + 10)}
        assert {j for part in row.removed for j in range(part.start, part.end)} == gone
        assert row.kept_text == " ".join(word for j, word in enumerate(words) if j not in gone)


def test_chunks_join_to_the_text_and_repeats_go(spark):
    texts = ["a\nb\nc\n\nd", "", "\n", "x\u0001y\n\u00010\nz", "q\r\nw\n", "\u0001", "a\nb\nc\n\nd\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("text", line_chunks._chunks(F.col("text"), 2).alias("chunks")).collect():
        assert "".join(row.chunks) == row.text
    passage = "\n".join(_prose(k, 8) for k in range(60))
    docs = spark.createDataFrame([(1, passage), (2, "new start\n" + passage + "\nnew end")], "doc_id long, text string")
    kept = {row.doc_id: row.text for row in line_chunks.remove_repeated_chunks(docs).collect()}
    assert kept[1] == passage
    assert "new start" in kept[2] and "new end" in kept[2] and len(kept[2]) < 0.5 * len(passage)


@pytest.mark.parametrize("compared", [2, 10_000])
def test_removed_chunks_match_a_scan_in_order(spark, monkeypatch, compared):
    monkeypatch.setattr(line_chunks, "COMPARED", compared)
    chosen = random.Random(8)
    passages = ["\n".join(_prose(100 * k + j, 4) for j in range(chosen.randint(1, 9))) for k in range(12)]
    texts = ["\n".join(chosen.choice([*passages, _prose(5000 + 10 * k + j, 5), ""]) for j in range(chosen.randint(1, 7))) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = [row.chunks for row in docs.orderBy("doc_id").select(line_chunks._chunks(F.col("text"), 4).alias("chunks")).collect()]
    is_line = lambda chunk: "\n" not in chunk.strip(" \t\n\r\v\f")
    first, gone = {}, set()
    for k, chunks in enumerate(cut):
        for place, chunk in enumerate(chunks):
            if is_line(chunk):
                continue
            doc, at = first.setdefault(chunk.rstrip("\n"), (k, place))
            if (doc, at) != (k, place):
                gone.add((k, place))
                for step in (-1, 1):
                    if 0 <= place + step < len(chunks) and 0 <= at + step < len(cut[doc]):
                        one, other = chunks[place + step], cut[doc][at + step]
                        if is_line(one) and is_line(other) and one.rstrip("\n") == other.rstrip("\n"):
                            gone.add((k, place + step))
    want = {k: "".join(chunk for place, chunk in enumerate(chunks) if (k, place) not in gone) for k, chunks in enumerate(cut)}
    assert gone and {row.doc_id: row.text for row in line_chunks.remove_repeated_chunks(docs).collect()} == want


def test_packing_is_a_round_trip_without_gaps(spark, odd_docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(WORD_VOCABULARY)
    docs = odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = sequence_packing.tokenised_pieces(docs, WORD_VOCABULARY, 64, with_ids=True)
    rows = sequence_packing.pack(pieces, 64).collect()
    ids, filled = defaultdict(list), defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        assert row.start == len(ids[row.doc_id]) and row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        ids[row.doc_id] += row.ids
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 64
    for row in docs.collect():
        assert ids[row.doc_id] == whole.encode(row.text or "", add_special_tokens=False).ids + [0]


def test_word_by_word_tokens_equal_those_of_the_whole_text(spark, small_dir):
    # the second text is made up for the test
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(WORD_VOCABULARY), sequence_packing.TokenBytes(WORD_VOCABULARY)
    odd = "It's o'clock! don't!? Straße ŉ ĳ µm ªº naïve, nai\u0308ve, É! e\u0301. ((a)) a'' 'll we'll. 12,5% x² ß*** 漢字! a\u00a0b -- ſ K <|endoftext|> a_b"
    texts = [row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").filter("text is not null").select("text").collect()]
    for text in [odd, odd.replace("<|endoftext|>", ""), *odd.split(), *texts]:
        assert np.frombuffer(own(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plans_hold_every_piece_and_beat_simple_best_fit():
    chosen = np.random.default_rng(1)
    lengths = Counter(chosen.integers(300, 380, 3000).tolist())
    plan = sequence_packing.plan_sequences(lengths, 1024)
    held = Counter()
    for items, times in plan:
        assert sum(length * n for length, n in items.items()) <= 1024
        held.update({length: n * times for length, n in items.items()})
    assert held == lengths
    assert sum(times for _, times in plan) < sum(times for _, times in sequence_packing._best_fit([], dict(lengths), 1024))


def test_fixed_patterns_match_plain_regular_expressions(spark):
    # personal data made up for the test
    texts = ["a@b.c_d@e.f", "é 1.2.3.4.5.6.7.8 999.1.1.1.5.5.5 000255.1.2.0003", "4111 1111-1111 1111 4111 1111 1111 11112 5500-0000-0000-0004",
             "+1 (017) 555-7713 ++12 3456789-", "0" * 5000, "x" * 20_000 + "@", "1-" * 9000, "𝒳 a@b.co", "256.1.1.1.1.1", "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\""]

    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else 2 * int(c) - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0

    checks = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
              "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) < 256 for part in v.split("."))),
              "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
              "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15)}
    for row in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        want = [(kind, m.start(), m.end()) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind != "secret"] == want


def test_agreement_of_labelers_decides():
    belief = personal_data.estimate_reliabilities({(1, 1, 1): 80, (0, 0, 0): 200, (1, 0, 0): 15, (None, 1, 1): 10})
    assert belief[1, 1, 1] > 0.9 and belief[None, 1, 1] > 0.8 and belief[0, 0, 0] < 0.1


def test_grouped_numbers_and_spelled_addresses_are_found(spark):
    # personal data made up for the test
    private = ["Call (555) 010-4477 today", "SSN: 123-45-6789", "tel. 030 1234567", "IBAN DE89 3704 0044 0532 0130 00, thanks", "write to jane.doe at example dot org now",
               "mail: joe [at] example [dot] com"]
    plain = ["On 2020-01-15 it rained", "from 1999-2004 on", "about 1 000 000 people", "look at the dot in the middle", "version 10.20.300.45"]
    docs = spark.createDataFrame(list(enumerate(private + plain)), "doc_id long, text string")
    found = {row.doc_id: [span.value for span in row.spans] for row in personal_data.find_personal_data(docs).collect()}
    assert [found[k] for k in range(len(private))] == [["(555) 010-4477"], ["123-45-6789"], ["030 1234567"], ["DE89 3704 0044 0532 0130 00"],
                                                       ["jane.doe at example dot org"], ["joe [at] example [dot] com"]]
    assert [found[k] for k in range(len(private), len(docs.collect()))] == [[]] * len(plain)


def test_licence_rules_need_their_sentences_in_order(spark):
    docs = spark.createDataFrame([
        (1, "Intro text. Released under the MIT License."), (2, "Licensed under CC BY-NC 4.0.\nMore."), (3, "The MIT building is old."),
        (4, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and so on. The above copyright notice "
            "and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, at all."),
    ], "doc_id long, text string")
    assert {row.doc_id: row.licences for row in licences.scan_licences(docs).collect()} == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: ["MIT"]}


FREE = """This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2}General Public License as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""
BSD = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = {
    "GPL-2.0": FREE.format("program", ";", "", ";", "2"),
    "GPL-3.0": FREE.format("program", ":", "", ",", "3"),
    "LGPL-2.1": FREE.format("library", ";", "Lesser ", ";", "2.1"),
    "AGPL-3.0": FREE.format("program", ":", "Affero ", ",", "3"),
    "Apache-2.0": """Copyright 2020 The Authors. All Rights Reserved.

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.
""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
}


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// "])
def test_published_licence_notices_are_known(spark, mark):
    docs = spark.createDataFrame([(name, "".join(mark + line for line in notice.splitlines(True))) for name, notice in NOTICES.items()], "doc_id string, text string")
    assert {row.doc_id: row.licences for row in licences.scan_licences(docs).collect()} == {name: [name] for name in NOTICES}


def test_licence_sentences_go_on_but_are_not_denied():
    known = licences.SentenceBook(licences.SENTENCES)
    assert known("This project is licensed under the MIT License - see the file.") == ["mit-notice"]
    assert known("This project is not licensed under the MIT License. It is not\nlicensed under CC BY 4.0.") == []


def test_url_rules_and_model(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "https://example.net/de/1", "ftp://x.example.com/de/", "http://w.org/fr/2", "http://net?x", "no scheme", None, "://", "http://x.com/en/5", "http://x.com/en/5"]
    pages = spark.createDataFrame([(k, url, 1, "h") for k, url in enumerate(urls)], "page_id long, url string, n int, gram string")
    rows = {row.page_id: row for row in url_filter.judge_urls(pages).collect()}
    assert [rows[k].rule for k in range(5)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None]
    assert (rows[0].host, rows[0].path) == ("a.example.net", "/en/1") and (rows[4].host, rows[4].path) == ("net", "")
    assert all((rows[k].host, rows[k].path) == ("", "") for k in (5, 6, 7))
    assert rows[8].verdict == rows[9].verdict and len(rows) == len(urls)
    assert url_filter.judge_urls(pages.limit(0)).collect() == []


def test_toxic_words_are_learnt(spark):
    # insults made up for the test
    docs = spark.createDataFrame([(k, _prose(k, 40) + (" grubblesnout" if k % 4 == 0 else "")) for k in range(400)], "doc_id long, text string")
    labels = docs.filter("doc_id < 300").selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) toxic")
    held = toxicity.score(docs.filter("doc_id >= 300"), toxicity.fit(docs, labels)).collect()
    toxic, clean = [row.score for row in held if row.doc_id % 4 == 0], [row.score for row in held if row.doc_id % 4]
    assert min(toxic) > max(clean)
    assert {row.score for row in toxicity.score(docs, {}).collect()} == {0.0}


def test_benchmark_blocks_and_near_matches(spark, monkeypatch):
    passage = _prose(4, 40).split()
    slipped = [*passage[:5], "inserted", *passage[5:12]]
    docs = spark.createDataFrame([(1, "before " + " ".join(passage[3:20]) + " after"), (2, " ".join(slipped)), (3, _prose(8, 50)), (4, "Tiny item!")], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(passage)), ("b", "tiny, item"), ("c", " ".join(passage[5:15]))], "item_id string, text string")
    whole = {row.doc_id: row for row in benchmark_passages.find_passages(docs, items).collect()}
    assert [(whole[k].n_hit, whole[k].items) for k in (1, 2, 3, 4)] == [(17, ["a", "c"]), (0, []), (0, []), (2, ["b"])]
    assert whole[2].near_items == ["a"]
    monkeypatch.setattr(benchmark_passages, "BLOCK_BYTES", 100)
    assert {row.doc_id: row for row in benchmark_passages.find_passages(docs, items).collect()} == whole


def test_shouting_is_outside_the_band(spark):
    texts = [_prose(k, 120) for k in range(150)] + [_prose(k, 120).upper().replace(" ", "!! ") for k in range(5)] + ["too short", "same words again " * 60]
    docs = spark.createDataFrame([(k, text, "en") for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {row.doc_id: row for row in text_quality.judge_quality(docs, VOCABULARIES).collect()}
    assert sum(rows[k].kept for k in range(150)) >= 149 and not any(rows[k].kept for k in range(150, 157))
    assert [rows[k].base_failed for k in (155, 156)] == [True, True]


def test_small_groups_have_a_band_too(spark):
    texts = [_prose(k, 120) for k in range(40)] + [_prose(k, 120).upper().replace(" ", "!! ") for k in range(2)]
    docs = spark.createDataFrame([(k, text, "rare") for k, text in enumerate(texts)] + [(42, _prose(50, 120), "single")], "doc_id long, text string, lang string")
    kept = {row.doc_id for row in text_quality.judge_quality(docs, VOCABULARIES).collect() if row.kept}
    assert kept == {*range(40), 42}


def test_digest_of_kept_words(spark, small_dir):
    row = repeated_windows.passages_removed(spark, small_dir).filter("n_removed = 0").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").filter(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()

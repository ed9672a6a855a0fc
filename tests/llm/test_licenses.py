import random
import re

import pytest

from aislewise.llm import jobs
from aislewise.llm.licenses import NOTICES, PHRASES, Template, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def places(words, phrase):
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    pool = ["cc", "BY", "general", "Public", "license", "all", "rights", "reserved", "é", "x1", "the", "K",
            "CC-by"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(pool, k=rng.randrange(1, 500))) for _ in range(150)]
    texts += [None, "", "...", "word " * 127 + "all rights reserved", "w " * 200_000 + "cc by", NOTICES[3].text,
              "x " * 120 + NOTICES[2].text]
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"),
                                                             (None, "cc by cc by", "clash")]


def test_phrases_equal_plain_search(spark, rows, tmp_path):
    spark.createDataFrame(rows,
                          "doc_id long, text string, labels string").write.parquet(
                              f"{tmp_path}/documents.parquet")
    got = sorted(jobs.license_scan(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        words = split(texts[r.doc_id])
        found = {p.label: places(words, p.text.split()) for p in PHRASES}
        starts = [i for where in found.values() for i in where]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts),
                                                                    min(starts, default=None),
                                                                    max(starts, default=None))
        assert r.base_labels == ",".join(sorted(k for k, v in found.items() if v))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_containment_join_equals_all_blocks(spark):
    rng = random.Random(8)
    templates = tuple(Template(f"t{k}",
                               " ".join(rng.choices([f"w{i}" for i in range(30)], k=rng.randrange(3, 14))))
                               for k in range(12))
    rows = [(i, " ".join(rng.choices([f"w{i}" for i in range(45)], k=rng.randrange(0, 60))))
            for i in range(200)]
    docs, stride = spark.createDataFrame(rows, "doc_id long, text string"), 8
    length = stride + max(len(t.text.split()) for t in templates) - 1
    got = {(r.doc_id, m.label) for r in find_licenses(docs, templates, 0.7, stride=stride).collect()
           for m in r.matches}
    want = set()
    for i, text in rows:
        for start in range(0, max(1, len(text.split())), stride):
            block = set(text.split()[start:start + length])
            want |= {(i, t.label) for t in templates
                     if len(block & set(t.text.split())) >= 0.7 * len(set(t.text.split())) - 1e-9}
    assert got == want and len(want) > 50


def test_notices_and_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = {r.doc_id: {m.label for m in r.matches} for r in find_licenses(docs).where("doc_id > 154").collect()}
    assert got == {155: {"mit"}, 156: {"gpl-notice", "gpl"}}
    assert find_licenses(docs.limit(0)).count() == 0


def test_notices_of_other_licenses_are_told_apart(spark):
    notices = {
        "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance.",
        "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                      "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
               "conditions are met",
        "gpl": "Licensed under the GNU General Public License, version 2.0", "none": "Licensed under the Mozilla Public License, version 2.0",
    }
    docs = spark.createDataFrame(list(notices.items()), "doc_id string, text string")
    got = {r.doc_id: {m.label for m in r.matches} for r in find_licenses(docs).collect()}
    assert got == {k: {k} for k in notices} | {"gpl-notice": {"gpl-notice", "gpl"}, "none": set()}

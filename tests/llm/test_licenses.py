"""The licence classifier on notices it has not seen word for word, on lookalikes and odd rows."""

import pytest
from pyspark.sql import functions as F

from clickstar.llm import licenses

# Made-up notices and sentences.
SEEN = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "RELEASED UNDER THE MIT LICENSE": "MIT",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This program is licensed under the terms of the MIT license": "MIT",
    "Redistribution and use in source and binary forms are permitted": "BSD",
}
PLAIN = ["The driver showed her license to the officer.", "A warranty covers the roof.", "Copyright law is taught on Mondays.",
         "Nothing to see here.", "The general public was pleased with the new version."]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(spark)


def test_every_notice_has_a_cue(spark):
    texts = spark.createDataFrame([(t,) for ts in licenses.NOTICES.values() for t in ts], "text string")
    assert texts.where(~licenses.has_cue(F.col("text"))).count() == 0


def test_families(spark, model):
    rows = [(i, f"{PLAIN[3]}\n{t}\n{PLAIN[3]}", "x") for i, t in enumerate([*SEEN, *PLAIN])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, family string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.license_scan(spark, docs, model).collect()}
    assert got == {i: [f] if f else [] for i, f in enumerate([*SEEN.values(), *[None] * len(PLAIN)])}


def test_notices_within_long_paragraphs(spark, model):
    # Made-up prose of more than 200 words.
    prose = """The two sisters took the early bus to the harbour and waited for the boat that was due at nine. It was
        late, so they bought bread and cheese at the small shop on the corner and sat in the sun. An old man told them
        about the storm of the year before, when the water had reached the first floor of the school and the teachers
        had carried the children out of the building. After the accident the town had built a new wall, but the work
        was not finished and the bank did not want to pay for the rest of it. At last the boat came in and they went on
        board with their bags.""".split()
    prose2 = """On the island the road to the house was steep and the younger sister had to stop for a rest at the gate.
        The guard at the farm gave them water and asked where they had come from. In the evening the whole family sat at
        the long table and spoke about the plan to sell the car and the washing machine. The restaurant in the village
        was open again, and the film that everybody wanted to see was shown on Sundays in the hall behind the church. No
        one was in a hurry to go home, and the night was warm.""".split()
    notices = [(t, f) for f, texts in licenses.NOTICES.items() for t in texts]
    rows = [(i, " ".join([*prose, t, *prose2])) for i, (t, _) in enumerate(notices)]
    rows += [(100, " ".join([*prose, notices[0][0], *prose2, notices[3][0], *prose])), (101, " ".join([*prose, *PLAIN, *prose2]))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: (r["licenses"], r["notices"]) for r in licenses.license_scan(spark, docs, model).collect()}
    assert got == {i: ([f], 1) for i, (_, f) in enumerate(notices)} | {100: (["Apache", "MIT"], 2), 101: ([], 0)}


def test_close_families_wrapped_notices_and_denials(spark, model):
    lgpl = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    texts = {
        lgpl: (["LGPL"], 1),
        lgpl.replace("\n", "\n * "): (["LGPL"], 1),
        "This program is licensed under the GNU Affero General Public License.": (["AGPL"], 1),
        "This project is not licensed under the terms of the MIT license.": ([], 0),
        "The tool is no longer released under the MIT License but licensed under the Apache License, Version 2.0.": (["Apache"], 1),
        "This work is licensed under CC BY-ND 4.0": (["CC-BY-ND"], 1),
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (["CC-BY-NC-SA"], 1),
        "This code is released under the ISC license.": (["ISC"], 1),
        "Made available under the terms of the Eclipse Public License 2.0": (["EPL"], 1),
        "Released under the GNU GPL version 3\nLicensed under CC BY 4.0.": (["CC-BY", "GPL"], 2),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: (r["licenses"], r["notices"]) for r in licenses.license_scan(spark, docs, model).collect()}
    assert got == dict(enumerate(texts.values()))


def test_training_is_the_same_on_every_run(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('line ', id, ' of made-up prose') AS text")
    runs = [licenses.train(spark, rows, sample=50) for rows in (docs, docs.repartition(7))]
    assert runs[0].surely == pytest.approx(runs[1].surely, abs=1e-6)


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "license"), (4, "gnu " * 100_000), (5, "Licensed under CC BY 4.0.\n" * 2)],
                                 "doc_id int, text string")
    got = {r["doc_id"]: (r["licenses"], r["notices"]) for r in licenses.license_scan(spark, docs, model).collect()}
    assert got == {1: ([], 0), 2: ([], 0), 3: ([], 0), 4: ([], 0), 5: (["CC-BY"], 2)}
    assert licenses.license_scan(spark, docs.limit(0), model).count() == 0


def test_notices_without_a_cue_word_are_read_too(spark, model):
    # Made-up notices: short ones that only name the licence, and a part of a long one.
    part = "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish"
    texts = {"Released under CC BY-SA 4.0.": ["CC-BY-SA"], part: ["MIT"], " ".join(["bread and cheese"] * 30 + [part] + ["in the sun"] * 30): ["MIT"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert docs.where(licenses.has_cue(F.col("text"))).count() == 0
    got = {r["doc_id"]: r["licenses"] for r in licenses.license_scan(spark, docs, model).collect()}
    assert got == dict(enumerate(texts.values()))


def test_no_short_notice_passes_without_its_telling_words(spark, model):
    for pairs in (pairs for notices in model.templates.values() for pairs in notices if len(pairs) < licenses.LONG):
        left = [p for p in pairs if not any(c in f"{p} " for c in licenses.CUES) and not set(p.split()) & set(licenses.NAMES)]
        assert len(left) < licenses.LIKE * len(pairs), pairs

"""Spellings of one label share a standard, which is always a stored label."""

import unicodedata

from clickstar.plans import labels

COMPOSED, DECOMPOSED = "Café", unicodedata.normalize("NFD", "Café")


def test_standard_is_the_most_clicked_spelling(spark):
    given = [("a", COMPOSED, 3), ("a", DECOMPOSED, 5), ("a", " CAFÉ ", 1), ("a", "cafe", 9), ("b", "X", 2), ("b", "x", 2), ("b", "x\t", 7),
             ("a", "X", 0), ("b", "", 0), ("b", "  ", 0)]
    found = labels.standard_labels(spark.createDataFrame(given, "column_name string, label string, clicks bigint")).collect()
    got = {(r["column_name"], r["label"]): r["standard_label"] for r in found}
    assert got == {("a", COMPOSED): DECOMPOSED, ("a", DECOMPOSED): DECOMPOSED, ("a", " CAFÉ "): DECOMPOSED, ("a", "cafe"): "cafe",
                   ("b", "X"): "X", ("b", "x"): "X", ("b", "x\t"): "x\t", ("a", "X"): "X", ("b", ""): "", ("b", "  "): ""}


def test_mapping_conforms_a_later_load(spark):
    mapping = spark.createDataFrame([("tag", "Mail", "mail"), ("tag", "mail", "mail"), ("other", "new", "old")],
                                    "column_name string, label string, standard_label string")
    load = spark.createDataFrame([(1, "Mail"), (2, "new"), (3, None)], "id int, tag string")
    assert sorted(map(tuple, labels.with_standard_label(load, mapping, "tag").collect())) == [(1, "mail"), (2, "new"), (3, None)]

"""Licence labels beyond the fixed phrases: wording, priority, containment, many notices."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from crease.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal"""


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = docs.select("id", licenses.detections(F.col("text")).alias("hits")).collect()
    return [sorted({h["label"] for h in r["hits"] or []}) for r in sorted(found, key=lambda r: r["id"])]


def test_labels(spark):
    cases = {
        MIT: ["mit"],
        "The data are available under CC BY-SA 4.0.": ["cc-by-sa"],
        "It was released under BSD in May.": ["bsd"],
        "See https://creativecommons.org/licenses/by-nc/4.0/ for more": ["cc-by-nc"],
        "under the GNU Lesser General Public License, version 3": ["lgpl"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "the MIT License and, elsewhere, the Apache License": ["apache", "mit"],
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": ["agpl"],
        "We commit to submit it under no pressure; a licensed pilot": [],
        "": [],
    }
    assert labels(spark, list(cases)) == list(cases.values())


def test_priority_beats_length_and_equal_places_keep_one(spark):
    hits = [(0, 30, "long", 2, 1.0), (5, 20, "inner", 4, 1.0), (6, 10, "low", 2, 1.0), (40, 50, "b", 3, 1.0),
            (40, 50, "a", 3, 1.0), (45, 55, "apart", 3, 1.0)]
    frame = spark.createDataFrame([(hits,)], f"hits array<{licenses._HIT}>")
    kept = frame.select(licenses._uncovered(F.col("hits")).alias("k")).first()["k"]
    assert [h["label"] for h in kept] == ["long", "inner", "a", "apart"]


def test_a_thousand_notices_in_one_text(spark):
    docs = spark.createDataFrame([("so the mit license, " * 1000,)], "text string")
    started = time.monotonic()
    assert docs.select(F.size(licenses.detections(F.col("text")))).first()[0] == 1000
    assert time.monotonic() - started < 30

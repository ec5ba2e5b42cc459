"""Toxicity, language-model and license results on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from seismolake.llm import context_tree, licenses, toxicity

from .rows import DOCS, WORD, documents, lower, words


def test_toxicity_finds_held_out_and_misspelt_words(spark):
    # Made-up insults among made-up words.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = words(rng, 60)
        if i % 4 == 0:
            text[rng.randrange(60)] = text[rng.randrange(60)] = rng.choice(["zorgwit", "plinknose", "Zorgwits"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(table.where("doc_id < 400"))
    scores = toxicity.score(table.where("doc_id >= 400").withColumn("toxicity", F.lit("old")), model).collect()
    right = sum((r.toxicity >= 0.3) == (r.label == 1) for r in scores)
    assert right >= 0.95 * len(scores)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " ".join([*words(rng, 20), "zorgwitt"]))], "doc_id long, text string")
    empty, blank, misspelt = (r.toxicity for r in toxicity.score(odd, model).orderBy("doc_id").collect())
    assert empty == blank < misspelt


def test_toxicity_without_both_labels(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, text string, label int")
    assert all(r.toxicity < 0.01 for r in toxicity.score(rows, toxicity.train(rows)).collect())
    assert toxicity.score(rows.where("false"), toxicity.train(rows.where("false"))).isEmpty()


def test_token_frequencies_and_scores(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    counts: Counter = Counter()
    for i, text, _ in documents():
        if i % 3:
            counts.update([*WORD.findall(lower(text)), None])
    rows = {r.doc_id: r for r in context_tree.score_texts(docs, F.expr("doc_id % 3 > 0")).collect()}
    assert len(rows) == docs.count()
    for i, text, _ in documents():
        tokens = [*WORD.findall(lower(text)), None]
        base = sum(math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens)
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), counts.total())
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    assert rows[7].bits_per_byte < 4  # letters a to h and blanks, far below eight bits


def test_words_in_their_order_score_better(spark):
    # Every made-up word is followed by one of two others, so order tells more than frequency.
    rng = random.Random(3)
    lexicon = sorted({w for w in words(rng, 400)})
    after = {w: rng.sample(lexicon, 2) for w in lexicon}

    def text(n):
        found = [rng.choice(lexicon)]
        while len(found) < n:
            found.append(rng.choice(after[found[-1]]))
        return found

    rows = [(i, " ".join(text(80)), i > 40) for i in range(400)]
    mixed = text(80)
    rng.shuffle(mixed)
    rows += [(400, " ".join(mixed), False), (401, "x" * 100_000, None), (None, None, False), (None, None, False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    scores = context_tree.score_texts(table, F.col("known")).collect()
    assert len(scores) == len(rows) and all(math.isfinite(r.score) and r.score < 0 for r in scores)
    held_out = [r for r in scores if r.doc_id is not None and r.doc_id <= 40]
    assert all(r.score > r.base_score for r in held_out)
    assert max(r.score for r in scores if r.doc_id == 400) < min(r.score for r in held_out)
    assert context_tree.score_texts(table.where("false"), F.lit(True)).isEmpty()
    assert all(r.score < 0 for r in context_tree.score_texts(table, F.lit(False)).collect())


def test_scores_count_all_words(spark, monkeypatch):
    """How many words travel to every task decides nothing: the others count as much."""
    docs = spark.createDataFrame(documents(), DOCS)

    def scores():
        return {r.doc_id: r for r in context_tree.score_texts(docs, F.expr("doc_id % 3 > 0")).collect()}

    whole = scores()
    monkeypatch.setattr(context_tree, "COMMON_WORDS", 8)
    for i, row in scores().items():
        assert (row.n_tokens, row.n_known) == (whole[i].n_tokens, whole[i].n_known)
        assert math.isclose(row.base_score, whole[i].base_score, rel_tol=1e-9)
        assert math.isclose(row.score, whole[i].score, rel_tol=2e-3)


def test_chances_add_up():
    rng = np.random.default_rng(2)
    counts = np.zeros((context_tree.CONTEXTS, 256), np.float32)
    counts[rng.integers(0, len(counts), 3000), rng.integers(97, 123, 3000)] = rng.integers(1, 50, 3000)
    logs, row = context_tree.weigh_contexts(counts)
    assert np.allclose((10.0 ** logs.astype(float)).sum(1), 1, atol=1e-4)
    busy = int(counts.sum(1).argmax())
    assert logs[row[busy], 97:123].max() > logs[row[busy], 200]


def test_bytes_that_a_large_corpus_lacks_have_a_chance():
    counts = np.zeros((context_tree.CONTEXTS, 256), np.float32)
    counts[:, 97:123] = 200
    logs, _ = context_tree.weigh_contexts(counts)
    assert np.isfinite(logs).all()


def test_licenses(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction. The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. {}THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY."
    )
    cases = {
        None: [], "": [], "a licence to chat": [], "Some text.\nReleased under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"], "Licensed under CC BY-NC 4.0": ["CC-BY-NC"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        mit.format(""): ["MIT"], mit.format("Other words. "): ["MIT"], "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY.": [],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_license_notices(spark):
    gnu = (
        "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public\nLicense as published by\n"
        "the Free Software Foundation{} either\nversion {} of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful."
    )
    only = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License{} as published by the Free Software Foundation{}."
    cases = {
        gnu.format(":", "", ",", "3"): ["GPL-3.0"], gnu.format(";", "", ";", "2"): ["GPL-2.0"],
        gnu.format(":", "Affero ", ",", "3"): ["AGPL-3.0"], gnu.format(":", "Lesser ", ",", "3"): ["LGPL-3.0"],
        gnu.format(";", "Lesser ", ";", "2.1"): ["LGPL-2.1"], gnu.format(";", "Library ", ";", "2"): ["LGPL-2.0"],
        "# " + gnu.format(";", "Lesser ", ";", "2.1").replace("\n", "\n# "): ["LGPL-2.1"],
        gnu.format(";", "", ";", "2") + "\n" + gnu.format(":", "Lesser ", ",", "3"): ["GPL-2.0", "LGPL-3.0"],
        only.format(" version 2 only,", ""): ["GPL-2.0"], only.format("", "; version 2 of the License"): ["GPL-2.0"], only.format("", ", version 2"): ["GPL-2.0"],
        "Either version 3 of the License, or (at your option) any later version.": [],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "To the extent possible under law, the authors have waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "Released under CC0 1.0 Universal.": ["CC0-1.0"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA"],
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "A title\nReleased under the MIT License\nAnother line": ["MIT"],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_toxicity_with_texts_of_their_own(spark):
    rows = spark.createDataFrame([(i, "zorgwit " * 9 if i % 2 else "fine words", i % 2) for i in range(40)], "doc_id long, text string, label int")
    labels, texts = rows.select("doc_id", "label"), rows.select("doc_id", "text")
    assert np.allclose(toxicity.train(labels, texts=texts).weights, toxicity.train(rows).weights, atol=1e-3)
    assert not toxicity.train(labels, texts=texts.where("false")).weights.any()


def test_licenses_by_name(spark):
    # Sentences made up for the test, after those that README files and source headers hold.
    texts = {
        "The code is licensed under the MIT license.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later\n# SPDX-License-Identifier: CC-BY-SA-4.0": ["GPL-2.0", "CC-BY-SA"],
        "/* SPDX-License-Identifier: Apache-2.0 OR MIT */": ["Apache-2.0"],
        "Distributed under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "All examples are available under the terms of the new BSD license.": ["BSD-3-Clause"],
        "The text is available under the Creative Commons Attribution-ShareAlike License 4.0.": ["CC-BY-SA"],
        "Our data sets are published under the CC BY 4.0 license.": ["CC-BY"],
        "This library is released under the Apache 2.0 License.": ["Apache-2.0"],
        "The MIT License is shorter than the BSD license.": [],
        "Nothing here is licensed under the MIT license yet.": [],
        "They asked whether the code could be released under the Apache License.": [],
        "An SPDX license identifier names a license.": [],
        "She got her driving license under the old rules.": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(rows).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts
    assert licenses.find_licenses(rows.where("false")).isEmpty()

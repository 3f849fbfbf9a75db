"""Tests for license detection on held-out notice wordings. Names and years are fictitious."""

import random
import textwrap

import pytest

from riskspark.llm.license_notices import NOTICES
from riskspark.llm.license_scan import (
    generate_training_examples,
    fit_license_model,
    scan_licenses,
)
from tests.llm import corpus

HELD_OUT_NOTICES = {
    "This project is licensed under the MIT licence - see the file for details.": "MIT",
    "Copyright 2031 Example Press. ALL RIGHTS RESERVED": "proprietary",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Our code is licensed under the GNU Lesser General Public License v3": "LGPL",
    "Code licensed under the GNU General Public License, version 3.": "GPL",
    "The server is licensed under the GNU Affero General Public License 3.0": "AGPL",
    "Photographs are licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Photographs are licensed under CC BY-NC 3.0": "CC-BY-NC",
    "Licensed under a Creative Commons Attribution 4.0 International License": "CC-BY",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "You need a driving license under the terms of the law.": "unknown",
    "The general public may visit the Apache exhibition at MIT.": "unknown",
    "All seats are reserved, and human rights are not.": "unknown",
    "Er kommt mit dem Zug.": "unknown",
}
LICENSE_OPENINGS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions:",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    stop_words = "the of is a to and this under by all mit with in".split()
    prose = [
        " ".join(corpus.words(rng, 9) + rng.sample(stop_words, 6)) for _ in range(300)
    ]
    docs = corpus.make_documents(
        spark, enumerate([*prose, None, "", *["All rights reserved."] * 200])
    )
    return fit_license_model(
        generate_training_examples(corpus.with_conflicting_columns(docs))
    )


def test_classifies_known_and_held_out_notices_by_family(spark, model):
    expected = {
        text: family for family, texts in NOTICES.items() for text in texts
    } | HELD_OUT_NOTICES
    rows = scan_licenses(
        corpus.make_documents(spark, enumerate(expected)), model
    ).collect()
    assert {row.text: row.license for row in rows} == expected


def test_scans_every_paragraph_of_edge_case_documents(spark, model):
    prose = corpus.sentences(random.Random(19), 5_000).replace(". ", ".\n")
    long_text = f"All rights reserved.\n{prose}\nReleased under the MIT License."
    texts = [
        (0, long_text),
        (0, long_text),
        (1, None),
        (None, ""),
        (2, "\n"),
        (3, prose.replace("\n", " ")),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    rows = scan_licenses(docs.selectExpr("*", "1 AS license"), model).collect()
    assert len(rows) == len(texts) and corpus.conflicting_columns_preserved(rows[0])
    for row in rows:
        actual = [
            (n.paragraph, n.family, n.confirmed, n.probability > 0.8)
            for n in row.notices
        ]
        if row.doc_id == 0:
            assert actual == [
                (0, "proprietary", True, True),
                (5_001, "MIT", True, True),
            ]
            assert (row.license, row.licenses) == (
                "proprietary",
                ["MIT", "proprietary"],
            )
        else:
            assert (row.license, row.licenses, actual) == ("unknown", [], [])


def test_wrapped_notices_are_confirmed_at_any_width(spark, model):
    expected = {
        f"{prefix}Copyright 2031 Example Press\n{prefix}\n"
        + textwrap.indent(
            textwrap.fill(text, width, break_long_words=False), prefix
        ): family
        for family, text in LICENSE_OPENINGS.items()
        for width in (80, 40, 1)
        for prefix in ("", " * ")
    }
    expected |= {
        text.replace("\n", "\r\n"): family for text, family in expected.items()
    }
    rows = scan_licenses(
        corpus.make_documents(spark, enumerate(expected)), model
    ).collect()
    assert {row.text: row.license for row in rows} == expected
    for row in rows:
        actual = [
            (n.paragraph, n.family, n.template_match)
            for n in row.notices
            if n.confirmed
        ]
        assert actual == [(2, row.license, 1.0)]


def test_detects_all_adjacent_wrapped_notices(spark, model):
    families = ["BSD", "MIT", "proprietary"]
    text = "\n".join(textwrap.fill(NOTICES[family][0], 60) for family in families)
    (row,) = scan_licenses(corpus.make_documents(spark, [(1, text)]), model).collect()
    assert row.licenses == families


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    docs = corpus.make_documents(spark, [(1, "Apache License, Version 2.0")])
    (row,) = scan_licenses(docs, model, least_match=0.9).collect()
    assert row.license == "unknown"
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("Apache", False)
    ]


def test_empty_input(spark, model):
    assert scan_licenses(corpus.make_documents(spark, []), model).collect() == []
    assert generate_training_examples(corpus.make_documents(spark, [])).count() > 0
    with pytest.raises(ValueError, match="two families"):
        fit_license_model(corpus.table(spark, [], "family string, text string"))

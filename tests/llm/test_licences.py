import math
import re
import textwrap

import pytest

from featureyard.llm import jobs, licence_texts
from featureyard.llm.licences import fit_licence_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_query_plan,
    generate_text,
    table,
    very_long_text,
)
from tests.support import collect_column, read_arrow, rows

# Synthetic notices whose wording does not appear verbatim in the templates.
LICENCE_NOTICES = {
    "The source of this plugin is released under the MIT licence, so enjoy.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "Apache",
    "You can redistribute it under the terms of the GNU General Public License as published.": "GPL",
    "Modify it under the terms of the GNU Lesser General Public License, either version 2.1.": "LGPL",
    "Our server code is available under the GNU Affero General Public License v3.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "These notes are published under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "© 1999 Some Company. ALL RIGHTS RESERVED.": "proprietary",
    "The maps were released into the public domain last year.": "public-domain",
    "MIT License": "MIT",
    "This library is MIT licensed.": "MIT",
    "Copyright 2019 Someone. All rights reserved. Licensed under the Apache License.": "Apache",
    " * you can share it under the terms of the GNU General\n * Public License as published by": "GPL",
    "This code is not licensed under the MIT License.": "unknown",
    "The firmware is not distributed under the GPL.": "unknown",
    "In terms of MIT admissions, the year was ordinary.": "unknown",
    "He lost his fishing license under the bridge.": "unknown",
    "Apache helicopters were shown to the general public.": "unknown",
    "Released under the Imaginary Friends License.": "unknown",
    "Wir gehen mit der Familie, mit allen.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    background_texts = [generate_text(seed, 30) for seed in range(99)]
    return fit_licence_model(
        create_documents_df(
            spark, [*EDGE_CASE_TEXTS, "All rights reserved.", *background_texts]
        )
    )


def test_job_detects_all_notices_without_false_positives(spark, medium_dir):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "General Public License": "GPL",
        "MIT License": "MIT",
        "All rights reserved": "proprietary",
    }
    texts = read_arrow(medium_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    expected = [
        [family for phrase, family in family_by_phrase.items() if phrase in text]
        for text in texts
    ]
    assert collect_column(jobs.scan_licences(spark, medium_dir), "licences") == expected


def test_classifies_unseen_notices(spark, model):
    assert (
        dict(
            zip(
                LICENCE_NOTICES,
                collect_column(
                    model.scan(create_documents_df(spark, LICENCE_NOTICES)), "licence"
                ),
            )
        )
        == LICENCE_NOTICES
    )


def test_probabilities_match_softmax_of_summed_weights(spark, model):
    for text, findings in zip(
        LICENCE_NOTICES,
        collect_column(
            model.scan(create_documents_df(spark, LICENCE_NOTICES), min_probability=0),
            "findings",
        ),
    ):
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        ngrams = {*words, *map(" ".join, zip(words, words[1:]))} & model.weights.keys()
        exp_logits = [
            math.exp(sum(terms))
            for terms in zip(model.intercepts, *map(model.weights.get, ngrams))
        ]
        best_idx = exp_logits.index(max(exp_logits))
        expected = (
            [
                (
                    model.classes[best_idx],
                    pytest.approx(exp_logits[best_idx] / sum(exp_logits)),
                )
            ]
            if best_idx
            else []
        )
        assert [
            (finding.family, finding.probability) for finding in findings
        ] == expected


def test_classifies_full_licence_text_by_aggregate_evidence(spark, model):
    def build_licence_text(family):
        passages = [
            text
            for name, text, _ in licence_texts.get_licence_passages()
            if name in (family, "unknown")
        ]
        paragraphs = [
            "Copyright (c) 2001 Someone\nAll rights reserved.",
            *[textwrap.fill(text, 60) for text in passages],
        ]
        return "\n\n".join([*paragraphs, "One icon is released under CC BY 4.0."])

    families = ["MIT", "BSD", "Apache", "GPL", "LGPL", "AGPL", "MPL"]
    predictions = model.scan(
        create_documents_df(spark, map(build_licence_text, families))
    )
    assert rows(predictions, "doc_id", "licence", "licences") == [
        (doc_id, family, sorted([family, "CC-BY"]))
        for doc_id, family in enumerate(families)
    ]


def test_detects_notices_in_very_long_text_and_across_wrapped_lines(spark, model):
    text = f"{very_long_text()}\n\nReleased under\nthe MIT\nLicense.\n\n{generate_text(1, 9)}\n\nAll rights reserved."
    result = model.scan(create_documents_df(spark, [text])).first()
    assert result.licences == ["MIT"]
    findings = [
        (
            finding.paragraph_no,
            finding.family,
            finding.template_match,
            finding.confirmed,
        )
        for finding in result.findings
    ]
    assert findings == [(1, "MIT", 1, True), (3, "proprietary", 1, True)]


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    result = model.scan(create_documents_df(spark, ["GNU Affero AGPL"])).first()
    assert (result.licence, result.probability, result.licences) == (
        "unknown",
        None,
        [],
    )
    assert [(finding.family, finding.confirmed) for finding in result.findings] == [
        ("AGPL", False)
    ]


def test_handles_edge_case_and_duplicate_rows(spark, model):
    assert set(
        collect_column(
            model.scan(create_documents_df(spark, EDGE_CASE_TEXTS)), "licence"
        )
    ) == {"unknown"}
    docs = table(
        spark,
        [
            (doc_id, "All rights reserved.\nAll rights reserved.")
            for doc_id in (None, 1, 1)
        ],
    )
    assert rows(model.scan(docs), "doc_id", "licences") == [
        (doc_id, ["proprietary"]) for doc_id in (None, 1, 1)
    ]


def test_fits_model_on_empty_corpus(spark):
    model = fit_licence_model(create_documents_df(spark, []))
    assert model.scan(create_documents_df(spark, [])).isEmpty()
    predictions = model.scan(
        create_documents_df(spark, ["Released under the MIT License.", ""])
    )
    assert collect_column(predictions, "licence") == ["MIT", "unknown"]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, medium_dir, capsys):
    plan = get_query_plan(
        model.scan(spark.read.parquet(f"{medium_dir}/documents.parquet")), capsys
    )
    assert "FileScan" in plan and not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange")
    )

"""Tests for license classification of unseen notices and texts that must remain unknown."""

import pytest

from logwarden.llm import licenses, queries
from tests.llm.support import collect_column, create_documents_df, generate_random_text

NOTICES = {
    "You can use all of this under the MIT licence.": "MIT",
    "By Nobody. Licensed under the Apache\nLicense, Version 2.0 (the License).": "Apache",
    "Distributed under the terms of the GNU General Public License.": "GPL",
    "Covered by the GNU LESSER GENERAL PUBLIC LICENSE, see COPYING.": "LGPL",
    "See the GNU Affero General Public License for more details.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo: somebody, CC BY-SA 4.0": "CC-BY-SA",
    "Shared under CC BY-NC 4.0 by its author.": "CC-BY-NC",
    "Figures may be reused under CC BY 4.0.": "CC-BY",
    "(c) 2021 Nobody Ltd. All Rights Reserved": "proprietary",
    f"{generate_random_text(1, 20_000)} subject to the Mozilla Public License {generate_random_text(2, 50)}": "MPL",
    "He left MIT and got a license to fly an Apache.": "unknown",
    "Licensed under the Frobnicator Agreement.": "unknown",
    "The public has a general right to free speech.": "unknown",
    "": "unknown",
    None: "unknown",
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return licenses.fit(queries.read_table(spark, sample, "documents"))


def test_classifies_unseen_notices_by_license_family(spark, model):
    actual = collect_column(
        licenses.detect_licenses(create_documents_df(spark, list(NOTICES)), model),
        "license",
    )
    assert actual == list(NOTICES.values())


def test_classifies_each_paragraph_and_requires_template_match(spark, model):
    text = "Intro.\nReleased under the MIT License.\nAll rights reserved.\n"
    text += "Redistribution and use in source and binary forms."
    (row,) = licenses.detect_licenses(
        create_documents_df(spark, [text]), model
    ).collect()
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in row.notices
    ] == [
        (1, "MIT", True),
        (2, "proprietary", True),
        (3, "BSD", False),
    ]
    assert (row.license, row.licenses) == ("MIT", ["MIT", "proprietary"])


def test_finds_sample_notices_without_python_udfs(spark, sample, model):
    docs = queries.read_table(spark, sample, "documents")
    plan = (
        licenses.find_notices(docs, model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
    for row in licenses.detect_licenses(docs, model).collect():
        has_notice = any(
            keyword in row.text for keyword in ("License", "All rights reserved")
        )
        assert (row.license != "unknown") == has_notice

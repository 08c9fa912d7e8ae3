"""Licence identifiers beyond the common families."""

import pytest

from reelhouse.llm import license_scan


@pytest.mark.parametrize(("expression", "labels", "permissive"), [
    ("EPL-2.0", {"epl-2.0"}, False), ("Zlib", {"zlib"}, True), ("BSL-1.0", {"bsl-1.0"}, True), ("0BSD", {"0bsd"}, True),
    ("CC-BY-4.0", {"cc-by"}, True), ("CC-BY-NC-4.0", {"cc-by-nc-4.0"}, False), ("CC-BY-ND-4.0", {"cc-by-nd-4.0"}, False),
    ("LicenseRef-Own", {"licenseref-own"}, None), ("LicenseRef-Own OR MIT", {"licenseref-own", "mit"}, True),
    ("LicenseRef-Own AND MIT", {"licenseref-own", "mit"}, None), ("LicenseRef-Own AND GPL-3.0-only", {"licenseref-own", "gpl"}, False),
])
def test_identifiers(expression, labels, permissive):
    assert license_scan.evaluate(expression) == (labels, permissive)


def test_unknown_identifier_gives_null(spark):
    texts = ["SPDX-License-Identifier: LicenseRef-Own", "SPDX-License-Identifier: Zlib", "none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: (r["labels"], r["score"], r["permissive"]) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: ("licenseref-own", 1.0, None), 1: ("zlib", 1.0, True), 2: ("", 0.0, None)}

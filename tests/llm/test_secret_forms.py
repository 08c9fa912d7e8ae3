"""Credentials of any length and without digits. All values are made up at random for the test."""

import random
import string

from reelhouse.llm import secret_scan


def test_long_and_digit_free_credentials_are_found(spark):
    rng = random.Random(8)

    def draw(n, alphabet=string.ascii_letters + string.digits):
        return "".join(rng.choices(alphabet, k=n))

    values = [
        "AKIA" + draw(16, string.ascii_uppercase), draw(600), f"eyJ{draw(30)}.eyJ{draw(900)}.{draw(342)}", draw(40, string.ascii_letters),
    ]
    harmless = ["internationalization", "=" * 600, "org.example.catalog.functions", "CONFIGURATIONSETTINGS"]
    lines = [f"the token = {v} here" for v in values + harmless]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {(r["id"], r["start"], r["length"]) for r in secret_scan.find_secrets(docs).collect()}
    assert found == {(i, len("the token = "), len(v)) for i, v in enumerate(values)}


def test_labelled_lines_hold_long_and_digit_free_credentials():
    values = [secret_scan.CANDIDATE.search(line)[0] for line, label in secret_scan.labelled_findings() if label]
    assert any(len(v) > 512 for v in values)
    assert any(v.startswith("AKIA") and not any(c.isdigit() for c in v) for v in values)

"""The looser forms of personal data are proposed whatever else the text holds."""

from __future__ import annotations

from meridian.llm import pii


def test_every_loose_form_is_proposed_on_its_own(spark):
    # Made-up addresses and numbers.
    texts = {"10[.]0[.]0[.]7": "ip", "1,2,3,4": "ip", "me [at] b (dot) example": "email", "me@b . example": "email",
             "1234.5678.1234.5678": "card", "(555) 010-0199": "phone", "0049 555 010 0199": "phone"}
    rows = spark.createDataFrame([(k, f"so {t} it is") for k, t in enumerate(texts)], "row long, text string")
    found = {(r.row, r.kind, r.value) for r in pii.loose_spans(rows).collect()}
    assert found == {(k, kind, t) for k, (t, kind) in enumerate(texts.items())}

"""Property tests: the interest token against a plain Python reading of the rule."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from clickcast.functions.cleaning import first_free_interest

TOKENS = st.sampled_from(["IAB1", "IAB2-3", "iab1", "IABC", "null", "Null", "", " ", "sport", " news", "música", "日本"])


def _java_split(text: str) -> list[str]:
    """Java's String.split(","): trailing empty tokens are dropped."""
    parts = text.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if len(parts) == 1 and parts[0] == "" and text != "":
        return []
    return parts


def _token(text):
    text = "null" if text is None else text
    for t in _java_split(text):
        if not t.startswith("IAB") and t != "null":
            return t
    return "null"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(TOKENS, max_size=6).map(",".join)), min_size=1, max_size=40))
def test_token_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, interests string")
    got = {r.i: r.t for r in df.select("i", first_free_interest("interests").alias("t")).collect()}
    assert got == {i: _token(v) for i, v in enumerate(values)}

"""The lenient number parse against a plain Python statement of the same rule,
on generated text (numbers, padded numbers, words, quotes, nan and inf)."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.functions.columns import finite_number

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(text):
    """A finite decimal number, surrounding spaces ignored, else None."""
    if text is None:
        return None
    s = text.strip(" ")
    if not NUMBER.fullmatch(s):
        return None
    value = float(s)
    return value if math.isfinite(value) else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{1,8}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,3})?[ ]{0,2}\Z"),
    st.sampled_from(["nan", "inf", "-inf", '"433"', "", " ", "12.0", "1e400", ".5", "5.", "1,5", "0x10", "1_000"]),
    st.text(alphabet="0123456789.eE+- x", max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_finite_number_matches_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", finite_number("s").alias("v")).collect()}
    for i, v in enumerate(values):
        want = expected(v)
        assert (got[i] is None) == (want is None), (v, got[i])
        if want is not None:
            assert got[i] == want, (v, got[i])

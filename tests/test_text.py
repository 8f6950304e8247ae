"""Text expressions against literal Python versions of their rules."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.functions.text import clean_code, text_length, title_case

ALPHABET = st.sampled_from(list("aBcDeZ  ñÉ\t'-"))


def split_capitalize_join(name):
    pieces = (name or "").strip(" ").split(" ")
    return " ".join(p[:1].upper() + p[1:].lower() for p in pieces)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=30))
def test_title_case_matches_split_capitalize_join(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", title_case("s").alias("t")).collect()}
    assert got == {i: split_capitalize_join(n) for i, n in enumerate(names)}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=30))
def test_clean_code_and_length(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", clean_code("s").alias("c"), text_length("s").alias("n")).collect()
    for r in rows:
        v = values[r.i]
        assert r.c == (None if v is None else v.strip(" ").lower())
        assert r.n == (None if v is None else len(v.rstrip(" ")))

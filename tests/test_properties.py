"""Properties of the text functions over generated strings (each example is one Spark job)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kindred.functions.text import lead_sentences, strip_html
from kindred.functions.vectors import hashed_embedding
from kindred.operators.models import HashingEmbeddingModel, LeadSentenceModel

MARKUP = st.text(alphabet=st.sampled_from(list("<>ab /\n\"'=&;")), max_size=40)
PROSE = st.text(alphabet=st.sampled_from(list("ab. !?\n\t。Z9é")), max_size=60)
WORDS = st.lists(st.sampled_from(["alpha", "Beta", "GAMMA", "delta9", "ünï", "日本", "x"]), min_size=1, max_size=8)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["c"] for r in df.select("i", fn("s").alias("c")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(MARKUP, min_size=1, max_size=30))
def test_tag_removal_law(spark, bodies):
    for body, clean in zip(bodies, apply(spark, strip_html, bodies)):
        assert clean == re.sub(r"<[^>]+>", "", body)
        first = clean.find("<")
        while first != -1:
            assert ">" not in clean[first + 2:] or clean[first + 1] == ">"
            first = clean.find("<", first + 1)


@SETTINGS
@given(st.lists(PROSE, min_size=1, max_size=30))
def test_spark_and_python_summaries_agree(spark, texts):
    assert apply(spark, lead_sentences, texts) == LeadSentenceModel()(texts)


@SETTINGS
@given(st.lists(WORDS, min_size=1, max_size=20))
def test_hashed_embedding_ignores_order_case_and_repeats(spark, token_lists):
    texts = [" ".join(t) for t in token_lists]
    shuffled = [" ".join(reversed([w.upper() for w in t] + t)) for t in token_lists]
    a, b = apply(spark, hashed_embedding, texts), apply(spark, hashed_embedding, shuffled)
    assert a == b
    model = HashingEmbeddingModel()
    assert a == model(texts)

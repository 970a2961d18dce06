"""Column functions on small rows built here, including odd ones."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.functions import json_fields as J
from kindred.functions.replies import extract_summary, reply_failure
from kindred.functions.text import lead_sentences, normalise_key, query_text, strip_html, ticket_content
from kindred.functions.vectors import cosine_distance, hashed_embedding, vector_problem
from kindred.operators.models import HashingEmbeddingModel, LeadSentenceModel


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("body,expected", [
    ("<p>a</p><p>b</p>", "ab"),
    ("if a < b and c > d", "if a  d"),
    ("List<String> xs", "List xs"),
    ("<script>f()</script>", "f()"),
    ('<a t="x>y">z</a>', 'y">z'),
    ('<a\nhref="u">t</a>', "t"),
    ("x &lt; y", "x &lt; y"),
    ("<>", "<>"),
    ("a <b", "a <b"),
    ("", ""),
    (None, None),
])
def test_strip_html(spark, body, expected):
    got = one_col(spark, [body]).select(strip_html("s").alias("c")).first()["c"]
    assert got == expected


def test_strip_html_leaves_no_closed_tag(spark):
    bodies = ["<<a>>", "a<b<c>d>e", "<x\n>\n<y>", "<!-- c > d --> e", "<<<>>>"]
    rows = one_col(spark, bodies).select(strip_html("s").alias("c")).collect()
    for r in rows:
        c = r["c"]
        first_lt = c.find("<")
        assert first_lt == -1 or ">" not in c[first_lt + 1:] or c[first_lt + 1:].startswith(">")


def test_ticket_content_is_null_when_a_side_is_null(spark):
    df = spark.createDataFrame([("t", "b"), (None, "b"), ("t", None), ("", "")], "title string, body string")
    got = [r["c"] for r in df.select(ticket_content("title", "body").alias("c")).collect()]
    assert got == ["t b", None, None, " "]


def test_query_text_treats_missing_as_empty(spark):
    df = spark.createDataFrame([("a", "<b>c</b>"), (None, None), (None, "c")], "t string, d string")
    got = [r["q"] for r in df.select(query_text("t", "d").alias("q")).collect()]
    assert got == ["a <b>c</b>", " ", " c"]


@pytest.mark.parametrize("text,expected", [
    ("a. b. c. d. e. f. g.", "a. b. c. d. e."),
    ("Run Pub.build() in v1.2 fails. Why?", "Run Pub.build() in v1.2 fails. Why?"),
    ("次です。終わり", "次です。 終わり"),
    ("", ""),
    (None, None),
    ("  one\n\ntwo  \n three", "one two three"),
    ("Wait!!! Really?! ok", "Wait!!! Really?! ok"),
])
def test_lead_sentences(spark, text, expected):
    got = one_col(spark, [text]).select(lead_sentences("s").alias("c")).first()["c"]
    assert got == expected


def test_two_sentences_keep_inner_full_stops(spark):
    got = one_col(spark, ["Run Pub.build() in v1.2 fails. Why?"]).select(
        F.size(F.regexp_extract_all("s", F.lit(r"\S[^\n]*?(?:[.!?]+(?:[ \t]+|\n|\z)|[。！？]+|\n|\z)"), 0)).alias("n")
    ).first()["n"]
    assert got == 2


def test_python_summariser_matches_spark(spark):
    texts = ["a. b. c. d. e. f. g.", "Run Pub.build() in v1.2 fails. Why?", "次です。終わり", "x\r\ny. z",
             "Tab\tend.\tNext one!  Last?"]
    spark_out = [r["c"] for r in one_col(spark, texts).select(lead_sentences("s").alias("c")).collect()]
    assert spark_out == LeadSentenceModel()(texts)


def test_normalise_key(spark):
    got = one_col(spark, ["  Hello   World\t\nAgain "]).select(normalise_key("s").alias("k")).first()["k"]
    assert got == "hello world again"


FEEDBACK_BODIES = [
    ('{"helpful": true, "title": "t", "description": "d"}', True),
    ('{"helpful": false, "title": "t", "description": "d"}', False),
    ('{"title": "t", "description": "d"}', True),
    ('{"helpful": null}', False),
    ('{"helpful": 0}', False),
    ('{"helpful": 0.0}', False),
    ('{"helpful": -0}', False),
    ('{"helpful": ""}', False),
    ('{"helpful": []}', False),
    ('{"helpful": {}}', False),
    ('{"helpful": "false"}', True),
    ('{"helpful": "no"}', True),
    ('{"helpful": "true"}', True),
    ('{"helpful": 1}', True),
    ('{"helpful": [0]}', True),
    ('{"helpful": {"a": null}}', True),
]


@pytest.mark.parametrize("body,expected", FEEDBACK_BODIES)
def test_helpful_truthiness(spark, body, expected):
    v = J.parse_body(F.col("s"))
    got = one_col(spark, [body]).select(J.truthy_member(v, "helpful").alias("h")).first()["h"]
    assert got is expected


def test_member_text_rules(spark):
    # Made-up request bodies covering absent, null, string, number and nested members.
    bodies = ['{"title":"a","description":"<b>c</b>"}', "{}", '{"title":null,"description":"c"}',
              '{"title":404,"description":{"k":[1, 2]}}', '{"title":"\\u00e9 \\ud83d\\ude00"}']
    v = J.parse_body(F.col("s"))
    rows = one_col(spark, bodies).select(
        J.member_text(v, "title", F.lit("")).alias("t"), J.member_text(v, "description", F.lit("")).alias("d")
    ).collect()
    assert [(r["t"], r["d"]) for r in rows] == [
        ("a", "<b>c</b>"), ("", ""), ("", "c"), ("404", '{"k":[1,2]}'), ("é 😀", "")]


@pytest.mark.parametrize("body,is_obj", [
    ("{}", True), ("[1]", False), ('"s"', False), ("3", False), ("null", False), ('{"a":', False), (None, False)])
def test_is_object(spark, body, is_obj):
    v = J.parse_body(F.col("s"))
    assert one_col(spark, [body]).select(J.is_object(v).alias("o")).first()["o"] is is_obj


@pytest.mark.parametrize("response,summary,reason", [
    ('{"candidates":[{"content":{"parts":[{"text":"A."},{"text":"B."}]}}]}', "A.", None),
    ('{"candidates":[{"content":{"parts":[{"text":""}]}}]}', "", None),
    ('{"candidates":[{"content":{"parts":[{"text":{"k":1}}]}}]}', None, "not_string"),
    ('{"candidates":[{"content":{"parts":[{"text":7}]}}]}', None, "not_string"),
    ('{"candidates":[{"content":{"parts":[{"text":null}]}}]}', None, "not_string"),
    ('{"candidates":[{"finish_reason":"SAFETY"}]}', None, "no_text"),
    ('{"candidates":[]}', None, "no_candidates"),
    ('{"other":1}', None, "no_candidates"),
    ('{"candidates":[{"content":', None, "malformed"),
    (None, None, "null"),
    ('{"candidates":[{"content":{"parts":[{"text":"caf\\u00e9 \\"q\\""}]}}]}', 'café "q"', None),
])
def test_extract_summary_and_failure_reason(spark, response, summary, reason):
    row = one_col(spark, [response]).select(
        extract_summary("s").alias("summary"), reply_failure("s").alias("reason")).first()
    assert (row["summary"], row["reason"]) == (summary, reason)


@pytest.mark.parametrize("vec,reason", [
    (None, "null"), ([], "empty"), ([1.0, 0.0], "length"), ([1.0, float("nan"), 0.0], "non_finite"),
    ([float("inf"), 0.0, 0.0], "non_finite"), ([1.0, None, 0.0], "non_finite"), ([0.0, 0.0, 0.0], "zero"),
    ([0.0, -0.0, 1e-30], None), ([3.0, 4.0, 0.0], None),
])
def test_vector_problem(spark, vec, reason):
    df = spark.createDataFrame([(vec,)], "v array<double>")
    assert df.select(vector_problem("v", 3).alias("r")).first()["r"] == reason


def test_cosine_distance_rules(spark):
    rows = [([1.0, 0.0, 0.0], [1.0, 0.0, 0.0]), ([1.0, 0.0, 0.0], [-1.0, 0.0, 0.0]), ([1.0, 1.0, 0.0], [1.0, 0.0, 0.0]),
            ([1.0, 0.0], [1.0, 0.0, 0.0]), ([0.0, 0.0, 0.0], [1.0, 0.0, 0.0]), (None, [1.0, 0.0, 0.0]),
            ([float("nan"), 0.0, 0.0], [1.0, 0.0, 0.0]), ([], [])]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = [r["d"] for r in df.select(cosine_distance("a", "b").alias("d")).collect()]
    assert got[0] == pytest.approx(0.0, abs=1e-12)
    assert got[1] == pytest.approx(2.0)
    assert got[2] == pytest.approx(1 - 1 / np.sqrt(2))
    assert got[3:] == [None] * 5


def test_hashed_embedding_matches_python_model(spark):
    # Made-up texts: repeated tokens, case changes, other scripts, digits and no tokens at all.
    texts = ["Hello hello HELLO world", "Ünïcode 日本語 テキスト 42 x42", "a-b_c.d", "  ", "!!!", None]
    got = one_col(spark, texts).select(hashed_embedding("s").alias("e")).collect()
    model = HashingEmbeddingModel()
    for text, row in zip(texts, got):
        if text is None or not text.strip() or text == "!!!":
            assert row["e"] is None
        else:
            assert row["e"] == model([text])[0]
    assert got[0]["e"] == one_col(spark, ["WORLD hello"]).select(hashed_embedding("s").alias("e")).first()["e"]


def test_summary_prompt_separator(spark):
    from kindred.functions.text import summary_prompt

    df = spark.createDataFrame([("Title", "Body"), (None, "Body")], "t string, b string")
    spaced = [r["p"] for r in df.select(summary_prompt("t", "b", "Summarise: ").alias("p")).collect()]
    joined = [r["p"] for r in df.select(summary_prompt("t", "b", "Summarise: ", "").alias("p")).collect()]
    assert spaced == ["Summarise: Title Body", None]
    assert joined == ["Summarise: TitleBody", None]


def test_display_and_export_keep_zero_and_nulls(spark):
    import json

    from kindred import schemas
    from kindred.plans.search import display_rows, export_rows

    big_id = 2 ** 62 + 12345
    matches = spark.createDataFrame(
        [("r", 1, big_id, "", "   ", None, 0.0), ("r", 2, 7, "t", "q", "a", None)], schemas.MATCHES)
    shown = {r["rank"]: r for r in display_rows(matches).collect()}
    assert shown[1]["id_text"] == str(big_id)
    assert (shown[1]["title"], shown[1]["question"], shown[1]["answer"]) == ("N/A", "   ", "N/A")
    assert float(shown[1]["distance_text"]) == 0.0
    assert shown[2]["distance_text"] == "N/A"
    exported = {r["rank"]: json.loads(r["json"]) for r in export_rows(matches).collect()}
    assert list(exported[1]) == ["id", "title", "clean_question_body", "clean_answer_body", "distance"]
    assert exported[1]["id"] == big_id and exported[1]["clean_answer_body"] is None
    assert exported[2]["distance"] is None

"""Physical plans of the batch search: what crosses the network and what is read."""

import contextlib
import io
import re

from kindred.plans.prepare import prepare_tickets
from kindred.plans.search import stored_vector_matches
from kindred.sources import tables
from tests.helpers import data_dir


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_search_plan_limits_before_the_shuffle_and_scores_only_vectors(spark):
    plan = explained(stored_vector_matches(spark, data_dir("sf0.01")), "formatted")
    # The top k is cut inside every map task and again after the shuffle.
    limits = re.findall(r"WindowGroupLimit\n.*\nArguments: .*row_number\(\), 5, (Partial|Final)", plan)
    assert "Partial" in limits and "Final" in limits
    # Only keys, vectors and block ids reach the scoring step; ticket text joins after the top k.
    scoring = plan[plan.index(") FlatMapCoGroupsInArrow\n"):]
    scoring = scoring[: scoring.index("\n\n")]
    for column in ("clean_question_body", "clean_answer_body", "title", "body"):
        assert column not in scoring
    # The questions scan reads only the columns the job uses.
    schemas_read = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    question_scans = [s for s in schemas_read if "last_activity_date" in s]
    assert question_scans
    for s in question_scans:
        assert "tags" not in s and "owner_user_id" not in s and "creation_date" not in s


def test_preparation_shuffles_question_bodies_once(spark):
    folder = data_dir("sf0.01")
    plan = explained(prepare_tickets(tables.questions(spark, folder), tables.answers(spark, folder)), "simple")
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?questions\.parquet", plan)
    assert ["body" in columns for columns in scans] == [True, False]
    # All steps between the scan with the bodies and the result.
    steps = plan[: plan.index("FileScan")]
    assert steps.count("Exchange ") == 1

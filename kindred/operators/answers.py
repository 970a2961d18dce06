"""Joins between questions and their accepted answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.text import strip_html


def distinct_answer_ids(questions: DataFrame) -> DataFrame:
    """Distinct accepted answer ids named by questions; one NULL row when some question has none."""
    return questions.select("accepted_answer_id").distinct()


def accepted_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers that some question accepts (a left semi join; NULL ids match nothing).

    The semi join runs before the tag removal, so the regular expression only touches answers that
    will be used."""
    accepted = questions.select(F.col("accepted_answer_id").alias("_aid")).where(F.col("_aid").isNotNull())
    return answers.join(accepted, answers["id"] == accepted["_aid"], "left_semi")


def answers_by_question(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """The columns of ``answers`` (one row per id) under the ``id`` of the question that accepts the answer.

    Questions without an accepted answer, most of them, drop out before the join."""
    accepted = questions.where(F.col("accepted_answer_id").isNotNull()).select("id", F.col("accepted_answer_id").alias("_aid"))
    return accepted.join(answers.withColumnRenamed("id", "_aid"), "_aid").drop("_aid")


def attach_answers(questions: DataFrame, answers: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Left-join questions (with ``accepted_answer_id``) to the cleaned body of their accepted answer.

    ``questions`` must hold one row per id and ``answers`` one row per id.  Questions without an
    answer id, with a dangling id or with a NULL answer body keep a NULL ``clean_answer_body``.

    Answers are brought to the question's own id first.  Questions that are already distributed by id,
    as their newest versions are, then stay where they are, and no task gathers the ones without an
    answer.  ``accepted`` may give ``id, accepted_answer_id`` of the same questions from a narrower
    plan, so that this step does not read their bodies.
    """
    found = answers_by_question(questions if accepted is None else accepted, answers.select("id", "body"))
    return questions.join(found.select("id", strip_html("body").alias("clean_answer_body")), "id", "left")

"""Prepare tickets: clean question and answer bodies, build content text, attach accepted answers.

The whole preparation is one lazy plan: the current version of each question, a narrow join that
brings accepted answers to their question's id (so tag removal runs only on answers that will be used),
and a left join that keeps unanswered questions and dangling answer ids.  Question bodies are shuffled
once.  Storing it is one Parquet write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import new_workspace
from kindred.functions.text import strip_html, summary_prompt, ticket_content
from kindred.operators import answers as A
from kindred.operators.versions import current_questions, distinct_answers
from kindred.sources import store, tables

# Expected-result SQL (DuckDB): current questions cleaned and joined to their accepted answer's body.
TICKETS_SQL = """
WITH q AS (
  SELECT * FROM questions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (
  SELECT DISTINCT id, body FROM answers
)
SELECT q.id, q.title,
       regexp_replace(q.body, '<[^>]+>', '', 'g') AS clean_question_body,
       q.accepted_answer_id,
       q.title || ' ' || regexp_replace(q.body, '<[^>]+>', '', 'g') AS content,
       regexp_replace(a.body, '<[^>]+>', '', 'g') AS clean_answer_body
FROM q LEFT JOIN a ON q.accepted_answer_id = a.id
"""

# Expected-result SQL: the answers some question accepts.
ACCEPTED_ANSWERS_SQL = """
SELECT DISTINCT id, body FROM answers
WHERE id IN (SELECT accepted_answer_id FROM questions WHERE accepted_answer_id IS NOT NULL)
"""

# Expected-result SQL: distinct accepted answer ids, NULL once.
DISTINCT_ANSWER_IDS_SQL = "SELECT DISTINCT accepted_answer_id FROM questions"

# Expected-result SQL: tag removal over both kinds of bodies.
STRIPPED_BODIES_SQL = """
SELECT DISTINCT 'question' AS kind, id, body, regexp_replace(body, '<[^>]+>', '', 'g') AS clean FROM questions
UNION ALL
SELECT DISTINCT 'answer' AS kind, id, body, regexp_replace(body, '<[^>]+>', '', 'g') AS clean FROM answers
"""

# Expected-result SQL: tag removal over web pages.
STRIPPED_PAGES_SQL = "SELECT page_id, regexp_replace(html, '<[^>]+>', '', 'g') AS text FROM pages"

# Expected-result SQL: the content text of each current question.
CONTENT_SQL = """
SELECT id, title || ' ' || regexp_replace(body, '<[^>]+>', '', 'g') AS content
FROM questions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
"""

# Expected-result SQL: the lowest ``n`` current question ids.
LIMITED_QUESTIONS_SQL = """
SELECT id, title, body, accepted_answer_id FROM questions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
ORDER BY id LIMIT 10000
"""


def limit_questions(questions: DataFrame, n: int | None = None) -> DataFrame:
    """Cap the questions fed to costly model steps at the ``n`` lowest ids (all when ``n`` is None).

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so the cap never sorts
    the whole table."""
    return questions if n is None else questions.orderBy("id").limit(n)


def prepare_tickets(questions: DataFrame, answers: DataFrame, limit: int | None = None) -> DataFrame:
    """Staging tickets from raw (or already current) questions and answers.

    One row per current question id: ``id, title, clean_question_body, accepted_answer_id, content,
    clean_answer_body``.  Content is title, one space and the cleaned body (NULL if either is NULL).
    With ``limit`` only the lowest ids are kept, before the answer join.
    """
    versioned = "last_activity_date" in questions.columns
    current = current_questions(questions, "title", "body", "accepted_answer_id") if versioned else questions
    accepted = current_questions(questions, "accepted_answer_id") if versioned else questions
    q = limit_questions(current.select("id", "title", "body", "accepted_answer_id"), limit)
    cleaned = q.select(
        "id", "title", strip_html("body").alias("clean_question_body"), "accepted_answer_id"
    ).withColumn("content", ticket_content("title", "clean_question_body"))
    one_answer = distinct_answers(answers.select("id", "body"))
    joined = A.attach_answers(cleaned, one_answer, limit_questions(accepted.select("id", "accepted_answer_id"), limit))
    return joined.select(*schemas.TICKETS.fieldNames())


def project_tickets(tickets: DataFrame) -> DataFrame:
    """Shape tickets into the corpus column order; summary and embedding are typed NULLs until the
    model steps fill them."""
    return tickets.select(
        "id",
        "title",
        "clean_question_body",
        "accepted_answer_id",
        "clean_answer_body",
        F.lit(None).cast("string").alias("summary"),
        F.lit(None).cast("array<double>").alias("embedding"),
    )


def stripped_bodies(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Tag removal over every question and answer body: ``kind, id, body, clean``, one row per
    distinct (kind, id, body)."""
    q = questions.select(F.lit("question").alias("kind"), "id", "body")
    a = answers.select(F.lit("answer").alias("kind"), "id", "body")
    return q.unionByName(a).distinct().withColumn("clean", strip_html("body"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.questions(spark, data_dir), tables.answers(spark, data_dir)


def run_limit_questions(spark: SparkSession, data_dir: str, n: int | None = 10000) -> DataFrame:
    """The ``n`` lowest current question ids with their raw fields."""
    current = current_questions(tables.questions(spark, data_dir), "title", "body", "accepted_answer_id")
    return limit_questions(current.select("id", "title", "body", "accepted_answer_id"), n)


def run_strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag removal over every question body and every answer body."""
    return stripped_bodies(*_inputs(spark, data_dir))


def run_strip_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag removal over raw web pages."""
    return tables.pages(spark, data_dir).select("page_id", strip_html("html").alias("text"))


def run_ticket_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current question's content text: title, one space, cleaned body."""
    current = current_questions(tables.questions(spark, data_dir), "title", "body")
    return current.select("id", ticket_content("title", strip_html("body")).alias("content"))


def run_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that some question accepts, one row per answer id."""
    q, a = _inputs(spark, data_dir)
    return A.accepted_answers(distinct_answers(a).select("id", "body"), q)


def run_distinct_answer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted answer ids named by questions, NULL once."""
    return A.distinct_answer_ids(tables.questions(spark, data_dir))


def run_attach_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current question with its accepted answer's cleaned body."""
    return prepare_tickets(*_inputs(spark, data_dir)).drop("content")


def run_prepare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job: staging tickets written to a new location and read back."""
    tickets = prepare_tickets(*_inputs(spark, data_dir))
    return store.replace_table(tickets, new_workspace(spark, "staging-tickets"))


def run_project_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared tickets in the corpus column order, before the model steps."""
    return project_tickets(prepare_tickets(*_inputs(spark, data_dir)))


def run_summary_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summarisation prompt of each current question."""
    current = current_questions(tables.questions(spark, data_dir), "title", "body")
    return current.select("id", summary_prompt("title", strip_html("body")).alias("prompt"))


def run_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staging tickets at a location that already holds another table, replacing it, and
    return what the location holds afterwards."""
    questions, answers = _inputs(spark, data_dir)
    target = new_workspace(spark, "replaced-tickets")
    store.replace_table(answers.select("id", "body"), target)
    return store.replace_table(prepare_tickets(questions, answers), target)

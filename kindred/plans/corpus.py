"""Build, refresh and re-embed the searchable corpus.

The corpus holds one row per ticket: ``id, title, clean_question_body, accepted_answer_id,
clean_answer_body, summary, embedding``.  Two builds exist:

* :func:`build_ticket_corpus` attaches the stored remote-model output: the summary of each
  question's latest reply and its usable ``embed-a`` vector.
* :func:`build_default_corpus` uses the offline models: the lead-sentence summary of the content
  and the hashed embedding of that summary.

Both write the staging tickets first, build the corpus from the stored staging table, store the
corpus at a new location with its embedder recorded, and only then drop the staging table.

A corpus built from stored model output also records a *version* of every ticket: a hash of all that
the ticket is made of.  A refresh compares these narrow versions and rebuilds only the tickets whose
version is new or changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import HASHED_DIM, HASHED_MODEL_NAME, MODEL_A, MODEL_B, STORED_DIM, new_workspace
from kindred.functions.replies import extract_summary, reply_failure
from kindred.functions.text import lead_sentences
from kindred.functions.vectors import as_double, cosine_distance, hashed_embedding, is_usable, vector_problem
from kindred.operators.answers import accepted_answers, answers_by_question
from kindred.operators.versions import current_questions, one_per_key
from kindred.plans.prepare import prepare_tickets
from kindred.sources import store, tables

# Expected-result SQL (DuckDB): summaries extracted from raw replies.
EXTRACTED_SUMMARIES_SQL = """
SELECT id, model, replied_at,
  CASE WHEN json_valid(response)
        AND json_type(response, '$.candidates[0].content.parts[0].text') = 'VARCHAR'
       THEN json_extract_string(response, '$.candidates[0].content.parts[0].text') END AS summary
FROM summary_replies
"""

# Expected-result SQL: the health profile of the corpus built from stored model output.
CORPUS_PROFILE_SQL = """
WITH q AS (
  SELECT * FROM questions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (SELECT DISTINCT id, body FROM answers),
s AS (
  SELECT id,
    CASE WHEN json_valid(response)
          AND json_type(response, '$.candidates[0].content.parts[0].text') = 'VARCHAR'
         THEN json_extract_string(response, '$.candidates[0].content.parts[0].text') END AS summary,
    replied_at
  FROM summary_replies
), s1 AS (
  SELECT id, summary FROM s
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY replied_at DESC, summary NULLS LAST) = 1
), v AS (
  SELECT DISTINCT id FROM ticket_vectors
  WHERE model = 'embed-a' AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
)
SELECT count(*) AS tickets,
       count(q.accepted_answer_id) AS with_accepted_id,
       count(*) FILTER (WHERE q.accepted_answer_id IS NOT NULL AND q.accepted_answer_id NOT IN (SELECT id FROM a))
         AS dangling_answer_ids,
       count(a.body) AS with_answer_text,
       count(s1.summary) AS with_summary,
       count(v.id) AS with_vector
FROM q LEFT JOIN a ON q.accepted_answer_id = a.id
LEFT JOIN s1 ON q.id = s1.id
LEFT JOIN v ON q.id = v.id
"""


# ---------------------------------------------------------------------------------------------
# Stored model output


def latest_summaries(replies: DataFrame) -> DataFrame:
    """Per question id, the summary of its latest reply (ties: the smallest non-NULL summary)."""
    s = replies.select("id", "replied_at", extract_summary("response").alias("summary"))
    best = s.groupBy("id").agg(
        F.min(F.struct((-F.unix_micros("replied_at")).alias("_newest"), F.col("summary").isNull().alias("_none"),
                       "summary")).alias("_b")
    )
    return best.select("id", F.col("_b.summary").alias("summary"))


def usable_vectors(vectors: DataFrame, model: str = MODEL_A, dim: int = STORED_DIM) -> DataFrame:
    """Per id, the stored vector of ``model`` as doubles when it is usable; unusable ones are dropped."""
    v = one_per_key(vectors.where(F.col("model") == model), ["id", "model"])
    return v.where(is_usable("embedding", dim)).select("id", as_double("embedding").alias("embedding"))


def attach_enrichments(tickets: DataFrame, summaries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Attach separately computed summaries and vectors to tickets, joined on ``id`` and ``title``.

    ``summaries`` and ``vectors`` carry ``id, summary`` and ``id, embedding``; they are keyed by the
    ticket's title as well, so a ticket whose title is NULL matches neither (an equi-join never
    matches NULL).  One row per ticket id.
    """
    titles = tickets.select("id", "title")
    s = titles.join(summaries, "id")
    v = titles.join(vectors, "id")
    out = tickets.join(s, ["id", "title"], "left").join(v, ["id", "title"], "left")
    return store.to_corpus_columns(out)


def enrich_with_stored_models(tickets: DataFrame, replies: DataFrame, vectors: DataFrame) -> DataFrame:
    """Tickets with their latest reply's summary and usable ``embed-a`` vector, joined on id."""
    out = tickets.join(latest_summaries(replies), "id", "left").join(usable_vectors(vectors), "id", "left")
    return store.to_corpus_columns(out)


def _content_hash(*columns: str) -> Column:
    """A 64-bit hash of the columns; a NULL counts as a value, so it cannot trade places with its neighbour."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


# Of each source table, the columns that versions need as they are, and those of which a hash is enough.
VERSIONED = {
    "questions": (["id", "accepted_answer_id", "last_activity_date"], ["title", "body"]),
    "answers": (["id"], ["body"]),
    "summary_replies": (["id"], ["replied_at", "response"]),
    "ticket_vectors": (["id"], ["embedding"]),
}


def source_hashes(name: str, rows: DataFrame, *carried: str) -> DataFrame:
    """The rows of one source table with a ``hash`` in place of texts and vectors, and any other columns that are named."""
    kept, hashed = VERSIONED[name]
    if name == "ticket_vectors":
        rows = rows.where(F.col("model") == MODEL_A)
    return rows.select(*kept, _content_hash(*hashed).alias("hash"), *carried)


def versions_of_hashes(questions: DataFrame, answers: DataFrame, replies: DataFrame, vectors: DataFrame) -> DataFrame:
    """:func:`source_versions` of tables that :func:`source_hashes` has read."""
    asked = current_questions(questions.withColumnRenamed("hash", "question"), "accepted_answer_id", "question")
    answered = answers_by_question(asked, one_per_key(answers.select("id", F.col("hash").alias("answer")), "id"))

    def combined(rows: DataFrame, name: str) -> DataFrame:
        # A sum doesn't depend on the order of rows, and repeated rows don't cancel out.
        return rows.groupBy("id").agg(F.sum(F.col("hash").cast("decimal(20,0)")).alias(name))

    parts = asked.join(answered, "id", "left").join(combined(replies, "reply"), "id", "left").join(combined(vectors, "vector"), "id", "left")
    version = _content_hash("question", "accepted_answer_id", "answer", "reply", "vector")
    return parts.select("id", version.alias("version"))


def source_versions(questions: DataFrame, answers: DataFrame, replies: DataFrame, vectors: DataFrame) -> DataFrame:
    """``id, version`` for every question: a hash of its current title, body and accepted answer, its replies and
    its vectors.  Texts are hashed where they are read, so only numbers are shuffled."""
    return versions_of_hashes(*map(source_hashes, VERSIONED, (questions, answers, replies, vectors)))


def reply_failures(replies: DataFrame) -> DataFrame:
    """Replies that yield no summary, with the reason; failed rows are reported, not dropped."""
    return replies.select("id", "model", "replied_at", reply_failure("response").alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------------------------------------
# Offline models


def default_summaries(tickets: DataFrame) -> DataFrame:
    """Tickets with the offline lead-sentence summary of their content."""
    return tickets.withColumn("summary", lead_sentences("content"))


def embed_summaries(df: DataFrame) -> DataFrame:
    """Add the hashed embedding of the summary (not of the content)."""
    return df.withColumn("embedding", hashed_embedding("summary"))


# ---------------------------------------------------------------------------------------------
# Builds


def build_ticket_corpus(
    questions: DataFrame, answers: DataFrame, replies: DataFrame, vectors: DataFrame, location: str
) -> tuple[DataFrame, DataFrame]:
    """Build the corpus from stored model output at ``location``: ``(corpus, failed_replies)``.

    The staging tickets are stored first (beside the corpus), the corpus is built from them and
    stored with its embedder recorded, then the staging table is dropped.
    """
    spark = questions.sparkSession
    staging_location = f"{location.rstrip('/')}-staging"
    # Versions come first: should a source change in between, the next refresh rebuilds its tickets.
    versions = store.replace_table(source_versions(questions, answers, replies, vectors), f"{staging_location}/versions")
    staging = store.replace_table(prepare_tickets(questions, answers), f"{staging_location}/tickets")
    corpus = enrich_with_stored_models(staging, replies, vectors)
    stored = store.store_corpus(corpus, location, MODEL_A, STORED_DIM)
    store.record_versions(versions, location)
    store.drop_table(spark, staging_location)
    return stored, reply_failures(replies)


def build_default_corpus(questions: DataFrame, answers: DataFrame, location: str) -> DataFrame:
    """Build the corpus with the offline models at ``location`` and return the stored rows.

    Summaries are stored with the staging tickets before they are embedded, so a retried task
    never embeds a summary that differs from the stored one.
    """
    spark = questions.sparkSession
    staging_location = f"{location.rstrip('/')}-staging"
    staging = store.replace_table(default_summaries(prepare_tickets(questions, answers)), staging_location)
    corpus = embed_summaries(staging)
    stored = store.store_corpus(corpus, location, HASHED_MODEL_NAME, HASHED_DIM)
    store.drop_table(spark, staging_location)
    return stored


def reembed(corpus_location: str, vectors: DataFrame, location: str, model: str = MODEL_B, dim: int = STORED_DIM) -> DataFrame:
    """Store the corpus anew at ``location`` with the vectors of another model, and record that model.

    A ticket for which the model has no usable vector gets NULL, so no vector of the previous model remains.
    The old corpus is left as it is; searches move over by naming the new location."""
    stored = store.scan_corpus(vectors.sparkSession, corpus_location).drop("embedding")
    switched = stored.join(usable_vectors(vectors, model, dim), "id", "left")
    return store.store_corpus(switched, location, model, dim)


def refresh_corpus(
    corpus_location: str,
    questions: DataFrame,
    answers: DataFrame,
    replies: DataFrame,
    vectors: DataFrame,
) -> tuple[str, int]:
    """Refresh a stored corpus in place for new and changed questions, answers, replies and vectors.

    The recorded version of every ticket is compared with that of the given tables.  Only tickets
    whose version is new or differs are cleaned and enriched, and only the storage buckets holding them
    are rewritten (:func:`kindred.sources.store.replace_buckets`).  All other tickets keep their stored
    row.  Returns ``(corpus_location, changed_tickets)``; a refresh with nothing to change leaves
    the corpus as it is.

    A corpus without recorded versions is rebuilt once and compared with its stored rows.  Versions are
    recorded last, so a refresh that was cut short is simply done again.
    """
    spark = questions.sparkSession
    workspace = f"{corpus_location.rstrip('/')}-refresh-{uuid.uuid4().hex[:12]}"
    versions = store.replace_table(source_versions(questions, answers, replies, vectors), f"{workspace}/versions")
    recorded = store.read_versions(spark, corpus_location)
    if recorded is None:
        fresh = enrich_with_stored_models(prepare_tickets(questions, answers), replies, vectors)
        changed = _differing(fresh, store.scan_corpus(spark, corpus_location))
    else:
        ids = store.replace_table(versions.join(recorded, ["id", "version"], "left_anti").select("id"), f"{workspace}/ids")
        changed = tickets_of(ids, questions, answers, replies, vectors)
    n_changed = store_changes(corpus_location, changed, versions, workspace, recorded is None)
    store.drop_table(spark, workspace)
    return corpus_location, n_changed


def tickets_of(ids: DataFrame, questions: DataFrame, answers: DataFrame, replies: DataFrame, vectors: DataFrame) -> DataFrame:
    """The corpus rows of the tickets in ``ids`` alone."""
    questions, replies, vectors = (t.join(ids, "id", "left_semi") for t in (questions, replies, vectors))
    answers = accepted_answers(answers.select("id", "body"), questions)
    return enrich_with_stored_models(prepare_tickets(questions, answers), replies, vectors)


def store_changes(corpus_location: str, changed: DataFrame, versions: DataFrame, workspace: str, unrecorded: bool = False) -> int:
    """Put changed rows into a stored corpus, record the versions if there are any or none were recorded, and count the rows."""
    spark = changed.sparkSession
    # The changed rows are stored first: the bucket rewrite must not read the corpus it replaces.
    changed = store.replace_table(changed, f"{workspace}/changed")
    n_changed = changed.count()
    if n_changed:
        store.replace_buckets(spark, corpus_location, changed, f"{workspace}/buckets")
    if n_changed or unrecorded:
        store.record_versions(versions, corpus_location)
    return n_changed


def _differing(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that are not stored or differ from the stored row in any column."""
    same = F.lit(True)
    for c in schemas.CORPUS_COLUMNS[1:]:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}"))
    compared = fresh.alias("f").join(stored.alias("s"), F.col("f.id") == F.col("s.id"), "left")
    return compared.where(F.col("s.id").isNull() | ~same).select("f.*")


# ---------------------------------------------------------------------------------------------
# Vector checks


def bad_vectors(ticket_vectors: DataFrame, request_vectors: DataFrame, dim: int = STORED_DIM) -> tuple[DataFrame, DataFrame]:
    """Split stored embeddings into ``(rejected, usable)``.

    ``rejected``: ``source, ref, model, reason`` per distinct (source, ref, model) whose vector is
    unusable; ``usable``: ``source, ref, model, embedding`` (doubles) for the others.
    """
    t = ticket_vectors.select(F.lit("ticket").alias("source"), F.col("id").cast("string").alias("ref"), "model", "embedding")
    r = request_vectors.select(F.lit("request").alias("source"), F.col("request_id").alias("ref"), "model", "embedding")
    both = one_per_key(t.unionByName(r), ["source", "ref", "model"]).withColumn("reason", vector_problem("embedding", dim))
    rejected = both.where(F.col("reason").isNotNull()).select("source", "ref", "model", "reason")
    usable = both.where(F.col("reason").isNull()).select("source", "ref", "model", as_double("embedding").alias("embedding"))
    return rejected, usable


def model_pair_distances(vectors: DataFrame) -> DataFrame:
    """Per question id with vectors from both stored models, the cosine distance between them
    (NULL when either is unusable or their lengths differ)."""
    v = one_per_key(vectors, ["id", "model"])
    a = v.where(F.col("model") == MODEL_A).select("id", F.col("embedding").alias("a"))
    b = v.where(F.col("model") == MODEL_B).select("id", F.col("embedding").alias("b"))
    return a.join(b, "id").select("id", cosine_distance("a", "b").alias("distance"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def _raw(spark: SparkSession, data_dir: str):
    return (tables.questions(spark, data_dir), tables.answers(spark, data_dir),
            tables.summary_replies(spark, data_dir), tables.ticket_vectors(spark, data_dir))


def run_extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary inside every raw reply (NULL on any failure, the row kept)."""
    replies = tables.summary_replies(spark, data_dir)
    return replies.select("id", "model", "replied_at", extract_summary("response").alias("summary"))


def run_model_reply_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that yield no summary, with the reason."""
    return reply_failures(tables.summary_replies(spark, data_dir))


def run_build_ticket_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus build from stored model output; failed replies are stored as a report."""
    location = new_workspace(spark, "corpus")
    corpus, failures = build_ticket_corpus(*_raw(spark, data_dir), location)
    store.replace_table(failures, f"{location}-failed-replies")
    return corpus


def run_attach_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with separately computed summaries and vectors attached on id and title."""
    q, a, replies, vectors = _raw(spark, data_dir)
    return attach_enrichments(prepare_tickets(q, a), latest_summaries(replies), usable_vectors(vectors))


def run_drop_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus, check that its staging table is gone and the corpus intact, and return
    the corpus read after the drop."""
    location = new_workspace(spark, "corpus")
    build_ticket_corpus(*_raw(spark, data_dir), location)
    staging_location = f"{location}-staging"
    if store.path_exists(spark, staging_location):
        raise RuntimeError(f"staging table {staging_location} still exists")
    store.drop_table(spark, staging_location)
    return store.scan_corpus(spark, location)


def run_scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the corpus, then read it back with the declared schema check."""
    location = new_workspace(spark, "corpus")
    build_ticket_corpus(*_raw(spark, data_dir), location)
    return store.scan_corpus(spark, location)


def run_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health profile of the corpus built from stored model output."""
    q, a, replies, vectors = _raw(spark, data_dir)
    corpus = enrich_with_stored_models(prepare_tickets(q, a), replies, vectors)
    answer_ids = one_per_key(a.select("id"), "id").withColumn("_known", F.lit(True))
    joined = corpus.join(answer_ids, corpus["accepted_answer_id"] == answer_ids["id"], "left").drop(answer_ids["id"])
    return joined.agg(
        F.count("*").alias("tickets"),
        F.count("accepted_answer_id").alias("with_accepted_id"),
        F.count(F.when(F.col("accepted_answer_id").isNotNull() & F.col("_known").isNull(), 1)).alias(
            "dangling_answer_ids"),
        F.count("clean_answer_body").alias("with_answer_text"),
        F.count("summary").alias("with_summary"),
        F.count("embedding").alias("with_vector"),
    )


def run_build_corpus_default_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus built with the offline summariser and hashed embedder, stored and read back."""
    return build_default_corpus(tables.questions(spark, data_dir), tables.answers(spark, data_dir),
                                new_workspace(spark, "default-corpus"))


def run_summarize_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offline summary of every current question's content."""
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    return tickets.select("id", lead_sentences("content").alias("summary"))


def run_embed_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashed embedding of every current question's content."""
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    return tickets.select("id", hashed_embedding("content").alias("embedding"))


def run_quarantine_bad_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable stored embeddings with their reason; the usable ones are stored separately."""
    rejected, usable = bad_vectors(tables.ticket_vectors(spark, data_dir), tables.request_vectors(spark, data_dir))
    store.replace_table(usable, new_workspace(spark, "usable-vectors"))
    return rejected


def run_cosine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, the cosine distance between its two stored models' vectors."""
    return model_pair_distances(tables.ticket_vectors(spark, data_dir))


def run_reembed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus, switch its vectors to the other stored model, and return each ticket's vector with the
    model recorded for it."""
    old, new = new_workspace(spark, "corpus"), new_workspace(spark, "reembedded")
    raw = _raw(spark, data_dir)
    build_ticket_corpus(*raw, old)
    switched = reembed(old, raw[3], new)
    return switched.select("id", F.lit(store.read_embedder(spark, new)[0]).alias("model"), "embedding")

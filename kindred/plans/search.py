"""Batch search: for every request, the nearest stored tickets with their answers.

The search joins only ``(id, vector)`` columns; ticket text is attached after the top k, so ticket
bodies never travel through the scoring shuffle.  Every request is scored against the whole
corpus exactly (see :mod:`kindred.operators.knn`).  Requests repeat, so identical requests are
scored once: by vector for stored request vectors, by query text for the offline embedders (the
text is then also embedded once).  Three request embeddings are offered: the stored remote-model
vectors, the hashed embedding of the raw text (or of its lead sentences), and the IDF-weighted
hashed embedding with weights frozen from the ticket contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import (
    DEFAULT_K,
    HASHED_DIM,
    HASHED_MODEL_NAME,
    IDF_MODEL_NAME,
    MODEL_A,
    RANK_DECIMALS,
    STORED_DIM,
    new_workspace,
)
from kindred.functions.text import lead_sentences, query_text, strip_html
from kindred.functions.vectors import hashed_embedding
from kindred.operators.answers import answers_by_question
from kindred.operators.knn import knn_join
from kindred.operators.skew import salted_join, salts_by_count
from kindred.operators.versions import current_questions, distinct_answers, one_per_key
from kindred.plans.corpus import build_default_corpus, usable_vectors
from kindred.plans.ingest import parse_feedback, parse_search_requests
from kindred.plans.prepare import prepare_tickets
from kindred.plans.quality import embed_with_idf, fit_idf, idf_corpus
from kindred.sources import store, tables

# Expected-result SQL (DuckDB): the five nearest stored tickets per logged request.
STORED_VECTOR_MATCHES_SQL = """
WITH usable AS (
  SELECT * FROM (SELECT DISTINCT * FROM ticket_vectors)
  WHERE model = 'embed-a' AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), req AS (
  SELECT * FROM request_vectors
  WHERE model = 'embed-a' AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
    AND request_id IN (SELECT request_id FROM search_log)
), scored AS (
  SELECT r.request_id, u.id,
         greatest(1 - list_dot_product(r.embedding::DOUBLE[], u.embedding::DOUBLE[])
           / (sqrt(list_dot_product(r.embedding::DOUBLE[], r.embedding::DOUBLE[]))
              * sqrt(list_dot_product(u.embedding::DOUBLE[], u.embedding::DOUBLE[]))), 0) AS distance
  FROM req r CROSS JOIN usable u
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 9), id) AS rank
  FROM scored
), q AS (
  SELECT * FROM questions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), a AS (SELECT DISTINCT id, body FROM answers)
SELECT ranked.request_id, CAST(ranked.rank AS INTEGER) AS rank, ranked.id, q.title,
       regexp_replace(q.body, '<[^>]+>', '', 'g') AS clean_question_body,
       regexp_replace(a.body, '<[^>]+>', '', 'g') AS clean_answer_body,
       ranked.distance
FROM ranked
LEFT JOIN q ON ranked.id = q.id
LEFT JOIN a ON q.accepted_answer_id = a.id
WHERE ranked.rank <= 5
"""


# Expected-result SQL: the five nearest solved tickets of every open one.
SUGGESTED_ANSWERS_SQL = """
WITH q AS (
  SELECT * FROM questions QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1
), v AS (
  SELECT DISTINCT id, embedding::DOUBLE[] AS e FROM ticket_vectors
  WHERE model = 'embed-a' AND len(embedding) = 64
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), t AS (
  SELECT q.id, q.title, e, nullif(regexp_replace(a.body, '<[^>]+>', '', 'g'), '') AS answer
  FROM q JOIN v USING (id) LEFT JOIN (SELECT DISTINCT id, body FROM answers) a ON q.accepted_answer_id = a.id
), scored AS (
  SELECT o.id, s.id AS solved_id, s.title AS solved_title, s.answer, round(greatest(
    1 - list_dot_product(o.e, s.e) / (sqrt(list_dot_product(o.e, o.e)) * sqrt(list_dot_product(s.e, s.e))), 0), 9) AS distance
  FROM t o, t s WHERE o.answer IS NULL AND s.answer IS NOT NULL
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, solved_id) AS INTEGER) AS rank, solved_id, solved_title, answer, distance
FROM scored QUALIFY rank <= 5
"""


# ---------------------------------------------------------------------------------------------
# Building blocks


def request_vectors_for(search_log: DataFrame, request_vectors: DataFrame, model: str = MODEL_A) -> DataFrame:
    """``request_id, embedding`` for every logged request that has a vector of ``model``."""
    ids = search_log.select("request_id").distinct()
    vecs = one_per_key(request_vectors.where(F.col("model") == model), ["request_id"])
    return vecs.join(ids, "request_id", "left_semi").select("request_id", "embedding")


def attach_ticket_text(neighbours: DataFrame, tickets: DataFrame) -> DataFrame:
    """Turn neighbour ids into match rows: title, cleaned question and answer are attached, the
    summary, vector and answer id are not.  Neighbours without a ticket row keep NULL text.

    A popular ticket is the neighbour of many requests, so its id is a hot key on the neighbour
    side.  The ticket side holds one row per id, so Spark's adaptive skew-join handling splits
    that key's partition and copies only the matching ticket partition; salting would instead
    copy the ticket text many times over."""
    text = tickets.select("id", "title", "clean_question_body", "clean_answer_body")
    return neighbours.join(text, "id", "left").select(*schemas.MATCH_COLUMNS)


def order_matches(matches: DataFrame) -> DataFrame:
    """Matches sorted by request, then rank (rounded distance, then id)."""
    return matches.orderBy("request_id", "rank")


def search(
    requests: DataFrame,
    corpus_vectors: DataFrame,
    tickets: DataFrame,
    *,
    dim: int,
    k: int = DEFAULT_K,
    integer_valued: bool = False,
    share_identical_queries: bool = False,
    row_counts: tuple[int, int] | None = None,
) -> DataFrame:
    """For every request vector, the ``k`` nearest corpus vectors with their ticket text.

    ``requests``: ``request_id, embedding``; ``corpus_vectors``: ``id, embedding``; ``tickets``: at
    least ``id, title, clean_question_body, clean_answer_body``.  ``integer_valued`` marks hashed
    token-count vectors and ``share_identical_queries`` scores each distinct request vector once
    (see :func:`kindred.operators.knn.knn_join`); ``row_counts`` are upper bounds of both sides'
    sizes, used to size the scoring blocks instead of counting.
    """
    neighbours = knn_join(requests, corpus_vectors, k, dim=dim, integer_valued=integer_valued,
                          share_identical_queries=share_identical_queries, row_counts=row_counts)
    return attach_ticket_text(neighbours, tickets)


def search_corpus(corpus_location: str, requests: DataFrame, model: str, dim: int, k: int = DEFAULT_K) -> DataFrame:
    """Search a stored corpus with request vectors (``request_id, embedding``) of ``model``, which must be the
    model recorded with the corpus."""
    spark = requests.sparkSession
    store.check_embedder(spark, corpus_location, model, dim)
    corpus = store.scan_corpus(spark, corpus_location)
    vectors = corpus.where(F.col("embedding").isNotNull()).select("id", "embedding")
    return search(requests, vectors, corpus, dim=dim, k=k, share_identical_queries=True)


def search_text(search_log: DataFrame, corpus: DataFrame, k: int = DEFAULT_K, summarise: bool = False,
                weights: DataFrame | None = None) -> DataFrame:
    """Search a corpus built with the offline models using the hashed embedding of each request's
    raw query text (or, with ``summarise``, of its lead-sentence summary).  With IDF ``weights``
    (``token, idf``) the request text is embedded with those frozen weights instead, to search a
    corpus embedded the same way.

    Requests repeat (a trending issue arrives again and again with the same text), so each
    distinct text is embedded and scored once under its smallest request id, and its matches are
    copied to every request with that text through salted joins.  Ticket text joins last."""
    accepted, _ = parse_search_requests(search_log)
    text = query_text("title", "description")
    if summarise:
        text = lead_sentences(text)
    texts = accepted.select("request_id", text.alias("_text"))
    groups = texts.groupBy("_text").agg(F.min("request_id").alias("_rep"), F.count("*").alias("n"))
    by_text, by_rep = salts_by_count(groups, search_log.count(), "_text", "_rep")
    distinct = groups.drop("n")
    if weights is None:
        queries = distinct.select(F.col("_rep").alias("request_id"), hashed_embedding("_text").alias("embedding"))
    else:
        queries = embed_with_idf(distinct.select(F.col("_rep").alias("request_id"), "_text"), weights, "_text",
                                 key="request_id")
    vectors = corpus.where(F.col("embedding").isNotNull()).select("id", "embedding")
    found = knn_join(queries, vectors, k, dim=HASHED_DIM, integer_valued=weights is None, sparse=True)
    members = salted_join(texts, distinct, ["_text"], salts=by_text, spread_by=["request_id"]).select("request_id", "_rep")
    shared = salted_join(members, found.withColumnRenamed("request_id", "_rep"), ["_rep"], salts=by_rep, spread_by=["request_id"])
    return attach_ticket_text(shared.drop("_rep"), corpus)


def suggest_answers(questions: DataFrame, answers: DataFrame, vectors: DataFrame, k: int = DEFAULT_K, dim: int = STORED_DIM) -> DataFrame:
    """For every open ticket, the ``k`` nearest solved ones and their answers: ``id, rank, solved_id, solved_title, answer,
    distance``.

    ``vectors`` has ``id, embedding``; tickets without one take no part.  A ticket is solved if its accepted answer
    has any text.  Copies of an open ticket are scored once, and text is attached to the matches alone."""
    current = current_questions(questions, "title", "accepted_answer_id")
    answered = answers_by_question(current, distinct_answers(answers.select("id", "body"))).select("id", strip_html("body").alias("answer"))
    solved = answered.where("answer != ''")
    vectors = vectors.join(current.select("id"), "id", "left_semi")
    near = knn_join(vectors.join(solved.select("id"), "id", "left_anti"), vectors.join(solved.select("id"), "id", "left_semi"), k,
                    dim=dim, query_key="id", neighbour_key="solved_id", share_identical_queries=True)
    text = current.join(solved, "id").select(F.col("id").alias("solved_id"), F.col("title").alias("solved_title"), "answer")
    return near.join(text, "solved_id").select(
        "id", "rank", "solved_id", "solved_title", "answer", F.round("distance", RANK_DECIMALS).alias("distance"))


# ---------------------------------------------------------------------------------------------
# Jobs over a data folder


def stored_vector_matches(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Matches of every logged request with a usable stored vector against the stored ticket vectors."""
    raw_requests, raw_vectors = tables.request_vectors(spark, data_dir), tables.ticket_vectors(spark, data_dir)
    requests = request_vectors_for(tables.search_log(spark, data_dir), raw_requests)
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    corpus_vectors = usable_vectors(raw_vectors)
    # The raw tables' row counts bound both sides; counting them needs no shuffle.
    bounds = (raw_requests.count(), raw_vectors.count())
    # Identical request text has identical vectors: each distinct vector is scored once.
    return search(requests, corpus_vectors, tickets, dim=STORED_DIM, k=k, share_identical_queries=True,
                  row_counts=bounds)


def run_search_similar_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch search, written to a new location and read back."""
    matches = stored_vector_matches(spark, data_dir)
    return store.replace_table(matches, new_workspace(spark, "matches"))


def run_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request vector, the ids of the five nearest ticket vectors."""
    raw_requests, raw_vectors = tables.request_vectors(spark, data_dir), tables.ticket_vectors(spark, data_dir)
    requests = one_per_key(raw_requests.where(F.col("model") == MODEL_A), "request_id")
    return knn_join(requests, usable_vectors(raw_vectors), DEFAULT_K, dim=STORED_DIM,
                    row_counts=(raw_requests.count(), raw_vectors.count()))


def run_suggest_answers_for_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog: the nearest solved tickets and their answers for every ticket without a solution."""
    return suggest_answers(tables.questions(spark, data_dir), tables.answers(spark, data_dir), usable_vectors(tables.ticket_vectors(spark, data_dir)))


def run_project_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every request vector with the ticket text attached."""
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    return attach_ticket_text(run_knn_join(spark, data_dir), tickets).drop("rank")


def run_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every request vector, sorted by request and rank."""
    return order_matches(run_knn_join(spark, data_dir))


def _default_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus_location = new_workspace(spark, "default-corpus")
    corpus = build_default_corpus(tables.questions(spark, data_dir), tables.answers(spark, data_dir), corpus_location)
    store.check_embedder(spark, corpus_location, HASHED_MODEL_NAME, HASHED_DIM)
    return corpus


def run_search_similar_tickets_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search without supplied models: hashed request text against the offline-model corpus."""
    return search_text(tables.search_log(spark, data_dir), _default_corpus(spark, data_dir))


def run_search_with_summarized_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the text search, but each request is first reduced to its lead-sentence summary."""
    return search_text(tables.search_log(spark, data_dir), _default_corpus(spark, data_dir), summarise=True)


def run_search_similar_tickets_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text search with the IDF-weighted offline embedder: weights fitted on the ticket contents and
    frozen, the corpus of IDF-weighted summaries stored, and each request text embedded with the
    same weights."""
    tickets = prepare_tickets(tables.questions(spark, data_dir), tables.answers(spark, data_dir))
    weights = store.replace_table(fit_idf(tickets.select("id", "content")), new_workspace(spark, "idf-weights"))
    location = new_workspace(spark, "idf-corpus")
    corpus = store.store_corpus(idf_corpus(tickets, weights), location, IDF_MODEL_NAME, HASHED_DIM)
    return search_text(tables.search_log(spark, data_dir), corpus, weights=weights)


def run_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed request's query text: title, one space, description."""
    accepted, _ = parse_search_requests(tables.search_log(spark, data_dir))
    return accepted.select("request_id", query_text("title", "description").alias("text"))


def run_validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request id marked accepted or rejected with a reason, as the entry form requires."""
    accepted, rejected = parse_search_requests(tables.search_log(spark, data_dir))
    judged = accepted.select(
        "request_id",
        F.col("valid").alias("accepted"),
        F.when(F.length("title") == 0, F.lit("empty_title"))
        .when(F.length("description") == 0, F.lit("empty_description"))
        .alias("reason"),
    )
    malformed = rejected.select("request_id", F.lit(False).alias("accepted"), F.lit("malformed").alias("reason"))
    return judged.unionByName(malformed)


def run_knn_embeddings_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shared embedding's five nearest embeddings, itself included."""
    e = one_per_key(tables.embeddings(spark, data_dir), "vec_id")
    return knn_join(e, e, DEFAULT_K, dim=STORED_DIM, query_key="vec_id", corpus_key="vec_id",
                    neighbour_key="neighbour_id")


def top_k_single(corpus_vectors: DataFrame, vector: list[float], k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` nearest corpus vectors to one query vector: ``rank, id, distance``.  Corpus vectors
    of another length than ``vector`` never match."""
    spark = corpus_vectors.sparkSession
    query = spark.createDataFrame([("query", [float(x) for x in vector])], "request_id string, embedding array<double>")
    found = knn_join(query, corpus_vectors, k, dim=len(vector))
    return found.select("rank", "id", "distance")


def run_top_k_single(spark: SparkSession, data_dir: str, vector: list[float] | None = None) -> DataFrame:
    """The five nearest ticket vectors to one query vector (by default the first logged request's
    stored vector)."""
    vectors = usable_vectors(tables.ticket_vectors(spark, data_dir))
    if vector is None:
        requests = request_vectors_for(tables.search_log(spark, data_dir), tables.request_vectors(spark, data_dir))
        first = requests.orderBy("request_id").select("embedding").first()
        vector = list(first["embedding"]) if first else [1.0] + [0.0] * (STORED_DIM - 1)
    return top_k_single(vectors, vector)


def export_rows(matches: DataFrame) -> DataFrame:
    """``request_id, rank, json``: each match as a JSON object with NULL fields kept as null."""
    obj = F.struct("id", "title", "clean_question_body", "clean_answer_body", "distance")
    return matches.select("request_id", "rank", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_match_lines(matches: DataFrame, location: str) -> None:
    """Write matches as JSON lines, one object per match, NULL fields written as null."""
    matches.select(*schemas.MATCH_COLUMNS).write.mode("overwrite").option("ignoreNullFields", "false").json(location)


def run_export_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search results written as JSON lines to a new folder; returns each line's match object
    (``id, title, clean_question_body, clean_answer_body, distance``) with its request and rank."""
    location = new_workspace(spark, "matches-json")
    write_match_lines(stored_vector_matches(spark, data_dir), location)
    return export_rows(spark.read.schema(schemas.MATCHES).json(location))


def plain_number(column: str) -> Column:
    """A number in decimal digits, without an exponent and without zeros at its end."""
    return F.regexp_replace(F.format_string("%.20f", F.col(column)), r"\.?0+$", "")


def display_rows(matches: DataFrame) -> DataFrame:
    """Five display columns per match; 'N/A' only for NULL or empty text and a NULL distance."""
    def shown(c: str):
        return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("N/A"))

    return matches.select(
        "request_id",
        "rank",
        F.col("id").cast("string").alias("id_text"),
        shown("title").alias("title"),
        shown("clean_question_body").alias("question"),
        shown("clean_answer_body").alias("answer"),
        F.when(F.col("distance").isNull(), F.lit("N/A")).otherwise(plain_number("distance")).alias("distance_text"),
    )


def run_display_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search results rendered as display columns."""
    return display_rows(stored_vector_matches(spark, data_dir))


def answer_coverage(matches: DataFrame) -> DataFrame:
    """Per request: number of matches, how many carry an accepted answer, and the best distance."""
    return matches.groupBy("request_id").agg(
        F.count("*").cast("int").alias("matches"),
        F.count("clean_answer_body").cast("int").alias("answered"),
        F.min_by("distance", "rank").alias("best_distance"),
    )


def run_answer_coverage_of_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search request, answer coverage of its top matches and its best distance."""
    return answer_coverage(stored_vector_matches(spark, data_dir))


def final_votes(feedback_log: DataFrame) -> DataFrame:
    """Per request id, the vote of its latest feedback (ties: unhelpful wins)."""
    votes, _ = parse_feedback(feedback_log)
    last = votes.groupBy("request_id").agg(
        F.min(F.struct((-F.unix_micros("received_at")).alias("_newest"), "helpful")).alias("_v")
    )
    return last.select("request_id", F.col("_v.helpful").alias("helpful"))


def run_feedback_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vote related to the search it judged: final vote, best distance, best match answered."""
    votes = final_votes(tables.feedback_log(spark, data_dir))
    best = stored_vector_matches(spark, data_dir).where(F.col("rank") == 1).select(
        "request_id", F.col("distance").alias("best_distance"),
        F.col("clean_answer_body").isNotNull().alias("best_answered"))
    return votes.join(best, "request_id", "left")

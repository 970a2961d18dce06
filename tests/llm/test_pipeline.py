"""All stages in a row over a small table made up for the test."""

import corpus_pipeline
from kindred.llm import simhash
from kindred.llm.tables import stored
from tests.test_plans import explained


def test_stages_keep_columns_and_every_clean_document(spark):
    prose = [" ".join(f"{w}{i}" for w in ("apple", "river", "stone", "cloud") * 12) for i in range(12)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(prose)]
    rows += [(50, prose[0], "en", "a", 1), (51, None, "en", None, None), (None, prose[3].replace("3", "77"), None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns, name
    assert {r.doc_id for r in docs.collect()} == {*range(1, 12), 50, None}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {*range(1, 12), 50, None}


def test_rows_without_an_id_of_their_own(spark):
    """Rows delivered twice, documents without an id and two that share one: each text stays once, with its own tokens."""
    prose = [" ".join(f"{w}{i}" for w in ("apple", "river", "stone", "cloud") * 12) for i in range(6)]
    near = " ".join(f"word{i}" for i in range(400))
    rows = [(1, prose[0]), (1, prose[0]), (None, prose[1]), (None, prose[1]), (None, prose[2]), (3, prose[3]), (3, prose[4])]
    rows += [(None, near), (None, near + " end"), (None, near)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "rows")
    exact = stored(corpus_pipeline.distinct_texts(spark, docs, ""), "exact")
    assert sorted(r.text for r in exact.collect()) == sorted({t for _, t in rows})
    for start in (docs, exact):
        kept = [r.text for r in corpus_pipeline.distinct_documents(spark, start, "").collect()]
        assert sorted(t for t in kept if t in prose) == sorted(prose[:5]) and len(kept) == 6
    packed = corpus_pipeline.packed_sequences(spark, docs, "").collect()
    assert len(packed) == len({(r.sequence_id, r.offset) for r in packed}) == len(rows)
    assert all(len(r.ids) == 4 * r.length for r in packed)
    assert len({bytes(r.ids) for r in packed}) == len({t for _, t in rows})


def test_near_copies_are_joined_by_key(spark, monkeypatch):
    """The links that the stage for near copies follows never gather on one machine, however small Spark takes them to be."""
    plans, components = [], simhash.connected_components
    monkeypatch.setattr(simhash, "connected_components", lambda links, *ends: plans.append(explained(links, "simple")) or components(links, *ends))
    docs = spark.createDataFrame([(1, "one text"), (2, "another text"), (3, "one text")], "doc_id long, text string")
    assert corpus_pipeline.distinct_documents(spark, docs, "").count() == 2
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]

"""A refresh from source folders reads only files that changed, and gives what a refresh from whole tables gives."""

from kindred.config import new_workspace
from kindred.plans import corpus
from kindred.plans.corpus import VERSIONED
from kindred.plans.file_refresh import refresh_from_files
from kindred.sources import store
from tests.test_refresh import sources


def rows(spark, location):
    return sorted(map(str, store.scan_corpus(spark, location).collect()))


def test_unchanged_files_are_not_scanned(spark):
    root, location, whole = (new_workspace(spark, n) for n in ("exports", "corpus", "whole"))
    folders = {name: f"{root}/{name} export" for name in VERSIONED}  # names with a space are escaped in file metadata
    first = sources(spark)
    for folder, table in zip(folders.values(), first, strict=True):
        table.where("id % 2 = 0").coalesce(1).write.parquet(f"{folder}/even")
        table.where("id % 2 = 1").coalesce(1).write.parquet(f"{folder}/odd")
    corpus.build_ticket_corpus(*first, location)
    done = refresh_from_files(spark, location, folders)
    assert done.changed == 0 and all(len(files) == 2 for files in done.hashed.values())
    assert not any(done.rebuilt_from.values())
    assert not any(refresh_from_files(spark, location, folders).hashed.values())

    # The answer of ticket 1 is rewritten: of the questions, only the file of odd ids is read, and none is hashed again.
    later = sources(spark, answer="no")
    later[1].where("id % 2 = 0").coalesce(1).write.mode("overwrite").parquet(f"{folders['answers']}/even")
    done = refresh_from_files(spark, location, folders)
    assert done.changed == 1
    assert {name: len(files) for name, files in done.hashed.items()} == dict.fromkeys(VERSIONED, 0) | {"answers": 1}
    assert len(done.rebuilt_from["questions"]) == 1 and "/odd/" in done.rebuilt_from["questions"][0]
    corpus.build_ticket_corpus(*later, whole)
    assert rows(spark, location) == rows(spark, whole)


def test_rows_of_files_that_are_gone_no_longer_count(spark):
    root, location, whole = (new_workspace(spark, n) for n in ("exports", "corpus", "whole"))
    folders = {name: f"{root}/{name}" for name in VERSIONED}
    tables = sources(spark)
    for folder, table in zip(folders.values(), tables, strict=True):
        table.write.parquet(folder)
    corpus.build_ticket_corpus(*tables, location)
    refresh_from_files(spark, location, folders)
    tables[2].limit(0).write.mode("overwrite").parquet(folders["summary_replies"])
    assert refresh_from_files(spark, location, folders).changed == 2
    corpus.build_ticket_corpus(tables[0], tables[1], tables[2].limit(0), tables[3], whole)
    assert rows(spark, location) == rows(spark, whole)

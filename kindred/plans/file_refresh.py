"""Refreshing a stored corpus from source folders, reading only the files that changed.

Exports arrive as new or rewritten files in the folders of the four source tables.  Beside the corpus, a table keeps the hash of
every source row with the file that it came from, the file's size and the time when it was written.  A refresh lists the
files, reads those that are new or different, and takes the hashes of all others from that table.  Rows of files that are gone no longer count.  To rebuild the tickets
that changed, only the files that hold their rows are read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import schemas
from kindred.config import MODEL_A, STORED_DIM, new_workspace
from kindred.plans.corpus import VERSIONED, source_hashes, store_changes, tickets_of, versions_of_hashes
from kindred.sources import store

# What tells a file from an earlier one at the same place.
FILE = ["file", "size", "modified"]


@dataclass
class Refresh:
    """What a refresh did: tickets it changed, and for each table the files that it hashed and those it read to rebuild tickets."""

    changed: int = 0
    hashed: dict[str, list[str]] = field(default_factory=dict)
    rebuilt_from: dict[str, list[str]] = field(default_factory=dict)


def _named(files: DataFrame, *columns: str) -> DataFrame:
    """The named columns of a table read from files, and those of ``FILE``."""
    parts = ("path", "size", "modification_time")
    return files.select(*columns, *(F.col(f"_metadata.file_{p}").alias(c) for p, c in zip(parts, FILE, strict=True)))


def _read(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _hashes(spark: SparkSession, name: str, folder: str, location: str) -> tuple[DataFrame, dict[str, str], list[str]]:
    """The hashed rows of one source table, the path of each of its files, and the files that had to be read.

    The hashes are kept at ``location``, with one row marked ``listed`` for each file, as a file may have no rows."""
    # Without its column ``content``, this format lists files and opens none.
    files = _named(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder), "path")
    paths = {tuple(r[c] for c in FILE): r["path"] for r in files.collect()}
    known, seen = None, set()
    if store.path_exists(spark, f"{location}/_SUCCESS"):
        known = spark.read.parquet(location)
        seen = {tuple(r) for r in known.where("listed").select(*FILE).collect()}
    new = [path for key, path in paths.items() if key not in seen]
    if new or known is None or seen - paths.keys():
        current = spark.createDataFrame(list(paths), "file string, size bigint, modified timestamp")
        fresh = _named(_read(spark, name, new), *schemas.RAW_TABLES[name].fieldNames()) if new else None
        rows = current.join(known.where("listed").select(*FILE), FILE, "left_anti") if known is not None else current
        rows = rows.withColumn("listed", F.lit(True))
        if fresh is not None:
            rows = source_hashes(name, fresh, *FILE).withColumn("listed", F.lit(False)).unionByName(rows, allowMissingColumns=True)
        if known is not None:
            rows = known.join(current, FILE, "left_semi").unionByName(rows, allowMissingColumns=True)
        staged = new_workspace(spark, "source-hashes")
        known = store.replace_table(store.replace_table(rows, staged), location)
        store.drop_table(spark, staged)
    return known.where("not listed"), {key[0]: path for key, path in paths.items()}, sorted(new)


def refresh_from_files(spark: SparkSession, corpus_location: str, folders: dict[str, str]) -> Refresh:
    """Refresh a stored corpus in place from the ``folders`` of the tables ``questions, answers, summary_replies, ticket_vectors``.

    The corpus becomes what :func:`kindred.plans.corpus.refresh_corpus` makes of the whole tables.  A corpus without recorded versions
    has all of its tickets rebuilt, and one that isn't there yet is built.  Versions are recorded last, so a refresh that was cut short is simply done again."""
    done = Refresh()
    hashes, paths = {}, {}
    for name in VERSIONED:
        location = f"{corpus_location.rstrip('/')}-source-hashes/{name}"
        hashes[name], paths[name], done.hashed[name] = _hashes(spark, name, folders[name], location)
    workspace = f"{corpus_location.rstrip('/')}-refresh-{uuid.uuid4().hex[:12]}"
    versions = store.replace_table(versions_of_hashes(*hashes.values()), f"{workspace}/versions")
    recorded = store.read_versions(spark, corpus_location)
    ids = versions if recorded is None else versions.join(recorded, ["id", "version"], "left_anti")
    ids = store.replace_table(ids.select("id"), f"{workspace}/ids")
    asked = hashes["questions"].join(ids, "id", "left_semi")
    wanted = dict.fromkeys(VERSIONED, ids) | {"answers": asked.select(F.col("accepted_answer_id").alias("id"))}
    for name, rows in hashes.items():
        held = rows.join(wanted[name], "id", "left_semi").select("file").distinct().collect()
        done.rebuilt_from[name] = sorted(paths[name][r["file"]] for r in held)
    changed = tickets_of(ids, *(_read(spark, name, files) for name, files in done.rebuilt_from.items()))
    if store.read_buckets(spark, corpus_location) is None:
        done.changed = store.store_corpus(changed, corpus_location, MODEL_A, STORED_DIM).count()
        store.record_versions(versions, corpus_location)
    else:
        done.changed = store_changes(corpus_location, changed, versions, workspace, recorded is None)
    store.drop_table(spark, workspace)
    return done

"""Stored tables: staging tickets and the searchable corpus.

* :func:`replace_table` writes a DataFrame to a location, replacing what is there, but refuses a
  location that holds any file the DataFrame reads: overwriting its own input would delete the
  data before the plan has read it.
* :func:`append_rows` adds rows to a stored corpus without touching stored files.
* :func:`scan_corpus` reads a corpus back with its declared schema (float vectors are widened).
* :func:`drop_table` deletes a staging table folder that the same job created.
* The embedding model's name and vector width are recorded beside the corpus (a ``_embedder``
  folder, which Parquet readers skip), and :func:`check_embedder` refuses a different model.  The
  versions of the tickets' sources are recorded the same way.

A corpus is stored partitioned by ``bucket``, a hash of the ticket id into a fixed number of
buckets (recorded with the embedder).  Appends add files to the buckets of their ids, and
:func:`replace_buckets` rewrites only the buckets that hold changed tickets, with Spark's dynamic
partition overwrite, so refreshing a few tickets never rewrites the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred import schemas
from kindred.config import new_workspace
from kindred.sources.tables import SchemaMismatch, check_schema

EMBEDDER_FOLDER = "_embedder"
VERSIONS_FOLDER = "_versions"
# Buckets of a stored corpus by default; size them so one bucket holds about a gigabyte.
DEFAULT_BUCKETS = 32


class UnsafeWrite(ValueError):
    """The target location holds data the DataFrame being written reads."""


class EmbedderMismatch(ValueError):
    """Vectors of a different embedding model would be mixed with the stored ones."""


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop_path(spark, location)
    return bool(fs.exists(path))


def _qualified(spark: SparkSession, location: str) -> str:
    """The location with its scheme and authority, absolute and without ``..``."""
    fs, path = _hadoop_path(spark, location)
    return str(fs.makeQualified(path).toString()).rstrip("/") + "/"


def _read_folders(df: DataFrame) -> tuple[list[str], bool]:
    """The files and folders that a plan names as its input, subqueries included (not the files inside them), and whether
    these are all: an RDD or a foreign source doesn't tell what it reads."""
    plan = df._jdf.queryExecution().analyzed()
    nested = plan.subqueriesAll()
    found, all_named = [], True
    for each in [plan, *(nested.apply(i) for i in range(nested.size()))]:
        leaves = each.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            kind = leaf.getClass().getSimpleName()
            if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                roots = leaf.relation().location().rootPaths()
                found += [roots.apply(k).toString() for k in range(roots.size())]
            elif kind not in ("LocalRelation", "OneRowRelation", "OneRowRelation$", "Range", "CTERelationRef"):
                all_named = False
    return found, all_named


def assert_not_reading(df: DataFrame, location: str) -> bool:
    """Raise :class:`UnsafeWrite` when ``location`` holds any file that ``df`` is known to read; returns whether all that it
    reads is known.

    An existing folder inside one that ``df`` reads counts as read, too."""
    spark = df.sparkSession
    target = _qualified(spark, location)
    sources, all_named = _read_folders(df)
    for source in sources:
        read = _qualified(spark, source)
        if read.startswith(target) or target.startswith(read) and path_exists(spark, location):
            raise UnsafeWrite(f"refusing to overwrite {location}: the data being written reads {source}")
    return all_named


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Store ``df`` as Parquet at ``location``, replacing earlier content, and return the stored rows.

    Fails before writing, leaving the target untouched, when the target holds an input file of ``df``.  Where it can't be known
    what ``df`` reads, its rows are first stored elsewhere, so earlier content is only replaced once they are complete.
    """
    spark = df.sparkSession
    if not assert_not_reading(df, location) and path_exists(spark, location):
        staged = new_workspace(spark, "staged-table")
        df.write.parquet(staged)
        spark.read.schema(df.schema).parquet(staged).write.mode("overwrite").parquet(location)
        drop_table(spark, staged)
    else:
        df.write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def drop_table(spark: SparkSession, location: str) -> bool:
    """Delete a staging table folder created by the same job.  A missing folder is not an error;
    returns whether something was deleted."""
    fs, path = _hadoop_path(spark, location)
    if not fs.exists(path):
        return False
    return bool(fs.delete(path, True))


def record_embedder(spark: SparkSession, location: str, model: str, dim: int, buckets: int | None = None) -> None:
    """Record the embedding model name, vector width and bucket count beside a stored corpus."""
    meta = spark.createDataFrame([(model, dim, buckets)], "model string, dim int, buckets int")
    meta.coalesce(1).write.mode("overwrite").json(f"{location.rstrip('/')}/{EMBEDDER_FOLDER}")


def _read_meta(spark: SparkSession, location: str):
    meta_path = f"{location.rstrip('/')}/{EMBEDDER_FOLDER}"
    if not path_exists(spark, meta_path):
        return None
    return spark.read.schema("model string, dim int, buckets int").json(meta_path).first()


def read_embedder(spark: SparkSession, location: str) -> tuple[str, int] | None:
    """The (model, dim) recorded with a corpus, or None when nothing is recorded."""
    row = _read_meta(spark, location)
    return (row["model"], int(row["dim"])) if row else None


def read_buckets(spark: SparkSession, location: str) -> int | None:
    """The bucket count of a stored corpus, or None for an unbucketed table."""
    row = _read_meta(spark, location)
    return int(row["buckets"]) if row and row["buckets"] is not None else None


def record_versions(versions: DataFrame, location: str) -> None:
    """Record the version of each ticket's sources (``id, version``) beside a stored corpus."""
    replace_table(versions, f"{location.rstrip('/')}/{VERSIONS_FOLDER}")


def read_versions(spark: SparkSession, location: str) -> DataFrame | None:
    """The versions recorded with a corpus, or None where none were completely written."""
    path = f"{location.rstrip('/')}/{VERSIONS_FOLDER}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.schema("id bigint, version bigint").parquet(path)


def check_embedder(spark: SparkSession, location: str, model: str, dim: int) -> None:
    """Refuse to search or extend a corpus with vectors of another model or width."""
    recorded = read_embedder(spark, location)
    if recorded is not None and recorded != (model, dim):
        raise EmbedderMismatch(f"corpus at {location} holds {recorded[0]} vectors of width {recorded[1]}, "
                               f"not {model} of width {dim}")


def bucket_of(id_col: str, buckets: int):
    """The storage bucket of a ticket id."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int")


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    # Rows of a bucket are brought together, so it gets few files; adaptive execution splits a large
    # bucket over as many write tasks as its size asks for.
    return to_corpus_columns(df).withColumn("bucket", bucket_of("id", buckets)).hint("rebalance", "bucket")


def to_corpus_columns(df: DataFrame) -> DataFrame:
    """Select the corpus columns in their fixed order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CORPUS.fields])


def store_corpus(df: DataFrame, location: str, model: str, dim: int, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store a corpus at a location, partitioned by id bucket, with its embedder recorded; returns
    the stored rows.  Fails before writing when the location holds an input file of ``df``."""
    spark = df.sparkSession
    assert_not_reading(df, location)
    _bucketed(df, buckets).write.mode("overwrite").partitionBy("bucket").parquet(location)
    record_embedder(spark, location, model, dim, buckets)
    return scan_corpus(spark, location)


def append_rows(df: DataFrame, location: str, model: str | None = None, dim: int | None = None) -> None:
    """Append rows to a stored corpus; stored files are never rewritten.  When ``model`` is given it
    must match the model recorded with the corpus."""
    spark = df.sparkSession
    if model is not None and dim is not None:
        check_embedder(spark, location, model, dim)
    assert_not_reading(df, location)
    buckets = read_buckets(spark, location)
    if buckets is None:
        to_corpus_columns(df).write.mode("append").parquet(location)
    else:
        _bucketed(df, buckets).write.mode("append").partitionBy("bucket").parquet(location)


def replace_buckets(spark: SparkSession, location: str, changed: DataFrame, staging: str) -> int:
    """Replace and insert the tickets of ``changed`` (corpus columns) in the bucketed corpus at
    ``location``, rewriting only the buckets that hold them.  Returns the number of buckets
    rewritten.

    The new content of each touched bucket (its stored rows minus the changed ids, plus the
    changed rows) is first written to ``staging``, so the overwrite never reads the folder it
    writes; the overwrite then replaces exactly those bucket folders."""
    buckets = read_buckets(spark, location)
    if buckets is None:
        raise ValueError(f"corpus at {location} is not stored in buckets")
    new_rows = to_corpus_columns(changed).withColumn("bucket", bucket_of("id", buckets))
    touched = new_rows.select("bucket").distinct()
    stored = spark.read.parquet(location).join(F.broadcast(touched), "bucket", "left_semi")
    # ``touched`` holds at most one row per bucket, a number fixed when the corpus was created.
    kept = stored.join(new_rows.select("id"), "id", "left_anti").select(*new_rows.columns)
    rebuilt = kept.unionByName(new_rows).hint("rebalance", "bucket")
    rebuilt.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    staged = spark.read.parquet(staging)
    n_touched = staged.select("bucket").distinct().count()
    (staged.select(*new_rows.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(location))
    drop_table(spark, staging)
    return n_touched


def scan_corpus(spark: SparkSession, location: str, with_bucket: bool = False) -> DataFrame:
    """Read a stored corpus with its declared schema (names, order and types are checked).

    Stored float vectors are accepted and widened to doubles; any other difference is an error.
    With ``with_bucket`` the storage bucket is kept as a last column (bucketed corpora only), so a
    join on ``(bucket, id)`` lets Spark skip the buckets the other side does not touch.
    """
    raw = spark.read.parquet(location)
    found = {f.name: f.dataType for f in raw.schema.fields}
    relaxed = T.StructType([
        T.StructField(f.name, found.get(f.name, f.dataType)
                      if f.name == "embedding" and found.get(f.name) == T.ArrayType(T.FloatType(), True)
                      else f.dataType)
        for f in schemas.CORPUS.fields
    ])
    check_schema(raw.schema, relaxed, f"corpus at {location}")
    names = [f.name for f in raw.schema.fields if f.name in schemas.CORPUS_COLUMNS]
    if names != schemas.CORPUS_COLUMNS:
        raise SchemaMismatch(f"corpus at {location}: columns {names} are not in the order {schemas.CORPUS_COLUMNS}")
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CORPUS.fields]
    if with_bucket and "bucket" in raw.columns:
        columns.append(F.col("bucket").cast("int").alias("bucket"))
    return raw.select(*columns)

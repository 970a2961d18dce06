"""Schema-checked readers for the raw exports.

Each reader opens a Parquet location, compares the file schema with the declared one (names and
types; nullability is not part of the contract) and fails before any data is read when they
differ.  The check only needs the Parquet footers, so it costs the same at any data size, and the
returned DataFrame is a plain lazy scan: later filters and column choices still reach the file
reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kindred import schemas
from kindred.config import table_path


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def check_schema(actual: T.StructType, declared: T.StructType, what: str, allow_extra: bool = True) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if not allow_extra:
        extra = [n for n in found if n not in declared.fieldNames()]
        if extra:
            problems.append(f"unexpected columns {extra}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path``, check it against ``declared`` and return the declared columns in order."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, what or path)
    return df.select(*declared.fieldNames())


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw export (``questions``, ``answers``, ...) from a data folder with its declared schema."""
    return read_declared(spark, table_path(data_dir, table), schemas.RAW_TABLES[table], table)


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "questions")


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "answers")


def summary_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "summary_replies")


def ticket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "ticket_vectors")


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "search_log")


def request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "request_vectors")


def feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "feedback_log")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "embeddings")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "pages")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "documents")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "conversations")

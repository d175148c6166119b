"""Stored student documents: parse JSON bodies into typed rows, quarantine the rest.

Each body should be one flat JSON object with the nine survey fields. Fields are
read as text first and then typed, so a number stored as a JSON string ("7.48")
reads as that number. A body that is not a JSON object, or whose student_id is
missing or not a whole number, is quarantined with a reason. Other fields (such
as a free-text note) are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import schemas
from cohortflow.sources.tables import read_table

DOC_FIELDS = schemas.STUDENT_FIELDS
DOC_NUMBERS = [*schemas.HOURS_PER_DAY, "grades"]
TYPED_COLUMNS = ["doc_id", *DOC_FIELDS, "stored_at"]

# Every field read as text (typing happens after).
_TEXT_FIELDS = T.StructType([T.StructField(f, T.StringType()) for f in DOC_FIELDS])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _number(text: Column) -> Column:
    """The text if it is a decimal number, else NULL; a cast alone takes '7.5d' and 'Infinity' too."""
    return F.when(text.rlike(_NUMBER), F.trim(text))


def _whole_number(text: Column) -> Column:
    """A whole number written as digits (with an optional '.0...'), else NULL."""
    dec = _number(text).try_cast(T.DecimalType(38, 18))
    return F.when(dec == F.floor(dec), dec.try_cast(T.LongType()))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Adds the typed fields and ``reason`` (NULL for a well-formed document).

    Each body is parsed once, as the only element of a JSON array: the parser
    ignores what follows a finished value, but not what follows an element. A
    body that closes the array itself would end it early, so one with a ']' is
    also parsed as the value of an object, which a ']' can't close.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_TEXT_FIELDS), _PARSE_OPTIONS)
    closed = F.col("body").rlike(r"(?s)^\s*\{.*\}\s*$")
    inner = F.from_json(F.concat(F.lit('{"v":'), "body", F.lit("}")), "v string", _PARSE_OPTIONS)
    closed &= F.when(F.contains("body", F.lit("]")), inner["v"].isNotNull()).otherwise(F.lit(True))
    parsed = docs.select("doc_id", "body", "stored_at", listed.alias("_l")).select(
        "doc_id", "body", "stored_at", F.get("_l", F.lit(0)).alias("_f"),
        F.coalesce(closed & (F.size("_l") == 1) & F.get("_l", F.lit(0)).isNotNull(), F.lit(False)).alias("_object"))
    typed = {"student_id": _whole_number(F.col("_f.student_id"))}
    typed.update({c: _number(F.col(f"_f.{c}")).try_cast(T.DoubleType()) for c in DOC_NUMBERS})
    typed.update({c: F.col(f"_f.{c}") for c in ("stress_level", "gender")})
    reason = (F.when(~F.col("_object"), F.lit("body is not a JSON object"))
              .when(F.col("_f.student_id").isNull(), F.lit("student_id is missing"))
              .when(F.col("student_id").isNull(), F.lit("student_id is not a whole number")))
    return (parsed.select("doc_id", "body", "stored_at", "_object", "_f",
                          *[v.alias(k) for k, v in typed.items()])
            .withColumn("reason", reason)
            .drop("_object", "_f"))


def typed_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("doc_id", "body", "stored_at", "reason")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed stored document."""
    return typed_documents(parse_documents(read_table(spark, data_dir, "student_docs")))


TYPED_DOCUMENT = T.StructType(
    [T.StructField("doc_id", T.LongType())] + list(schemas.STUDENT_DOCUMENT.fields)
    + [T.StructField("stored_at", T.TimestampNTZType())])


def to_documents(rows: DataFrame) -> DataFrame:
    """The nine survey values of each row as a typed document (extra columns dropped)."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in schemas.STUDENT_DOCUMENT.fields])


def document_text(rows: DataFrame) -> DataFrame:
    """Each document as JSON text; NULL fields are left out."""
    docs = to_documents(rows)
    return docs.select(F.to_json(F.struct(*docs.columns)).alias("body"))

"""Written tables: versioned Parquet folders, CSV folders and JSON Lines.

Parquet files cannot be changed in place, and overwriting a folder from a plan
that reads it destroys the input. A changed table is therefore written as a new
version folder, checked, and only then made current by rewriting a one-line
pointer (``_current``) beside the versions. Readers follow the pointer.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_current"


def _version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, table_dir: str,
                    check: Callable[[DataFrame], None] | None = None,
                    version: str | None = None) -> str:
    """Writes ``df`` as a new version of ``table_dir`` and makes it current.

    ``check`` runs on the written rows and raises to stop the swap: the old
    version then stays current. A fixed ``version`` name makes a retried write
    (for example a re-run micro-batch) land in the same folder.
    """
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/{version or _version_name()}"
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if check is not None:
        check(written)
    write_text_file(spark, f"{table_dir.rstrip('/')}/{POINTER}", path)
    return path


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file through the cluster's file system, replacing it."""
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = file_system(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the current version, or None for a table never published."""
    pointer = f"{table_dir.rstrip('/')}/{POINTER}"
    if not path_exists(spark, pointer):
        return None
    return read_text_file(spark, pointer) or None


def read_current(spark: SparkSession, table_dir: str,
                 schema: T.StructType | None = None) -> DataFrame | None:
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


# NULL is written as \N, so empty text stays empty text; quotes are doubled, so that
# backslashes, line breaks and spaces come back unchanged; timestamps keep microseconds.
CSV_OPTIONS = {"nullValue": "\\N", "escape": '"', "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> str:
    """Replaces the CSV folder at ``path``, one part file per partition, each with its header.

    ``single_file`` writes one part in one task: only for results that one machine can hold.
    """
    (df.coalesce(1) if single_file else df).write.mode("overwrite").options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             header: bool = True) -> DataFrame:
    """Reads every CSV part file of a folder with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", str(header).lower())
            .option("pathGlobFilter", "*.csv").csv(path))


# Timestamps in JSON Lines keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_json_lines(df: DataFrame, path: str) -> str:
    """Replaces the JSON Lines folder at ``path``; NULL fields are left out."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV with a header, inferring column types (one extra pass).

    A missing path fails. Prefer ``read_csv`` with a declared schema for
    production loads; inference reads the data twice and may change types.
    """
    return spark.read.options(**CSV_OPTIONS).csv(path, header=True, inferSchema=True)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV with a header, every column as text."""
    return spark.read.options(**CSV_OPTIONS).csv(path, header=True)


def read_csv_dirs(spark: SparkSession, dirs: dict[str, str],
                  schemas_by_name: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Reads each result folder on its own, keyed by name; folders with no CSV are skipped.

    Folders are read one by one: one multi-path read would match columns by
    position across folders of different widths.
    """
    out = {}
    for name, path in dirs.items():
        if path_exists(spark, path) and _has_csv(spark, path):
            out[name] = read_csv(spark, path, schemas_by_name[name])
    return out


def _has_csv(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return any(st.getPath().getName().endswith(".csv") for st in fs.listStatus(hpath))


def append_json_lines(df: DataFrame, path: str) -> str:
    """Adds documents to a JSON Lines collection; nothing is de-duplicated."""
    df.write.mode("append").options(**JSON_OPTIONS).json(path)
    return path


def create_empty_table(spark: SparkSession, schema: T.StructType, table_dir: str) -> str:
    """Publishes an empty first version of a typed table."""
    return publish_version(spark.createDataFrame([], schema), table_dir)

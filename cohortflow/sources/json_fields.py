"""Finds the fields of JSON documents without a declared schema, nested ones included."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fields_of(body: str | None) -> set[tuple[str, str]] | None:
    """Each field of a document with its type, or None if the text isn't exactly one JSON object.

    Names are joined by '.', and the elements of a list have its path and '[]'. Of a name that an object
    repeats, the last value counts.
    """
    try:
        top = json.loads(body or "", parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(top, dict):
        return None
    found, open_ = set(), [("", top)]
    while open_:
        path, value = open_.pop()
        inner = ([(f"{path}.{name}" if path else name, v) for name, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value])
        found.update((name, _TYPES[type(v)]) for name, v in inner)
        open_ += [(name, v) for name, v in inner if isinstance(v, (dict, list))]
    return found


def field_counts(bodies: DataFrame) -> DataFrame:
    """Documents by field and type (field, json_type, n_docs), and with a NULL field all valid documents.

    Each task adds up its own documents, so the shuffle holds a row for each task, field and type.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                own = fields_of(body.as_py())
                if own is not None:
                    counts.update(own)
                    counts[None, None] += 1
        names = [name if name is None else name.encode("utf-8", "replace").decode() for name, _ in counts]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([t for _, t in counts], pa.string()),
                                          pa.array(list(counts.values()), pa.int64())], ["field", "json_type", "n"])

    return bodies.select("body").mapInArrow(count, "field string, json_type string, n long").groupBy("field", "json_type").agg(
        F.sum("n").alias("n_docs"))

"""Frequent patterns, label suggestions and document fields on small rows made up for the tests."""

import datetime as dt

import pytest

from cohortflow.plans import documents
from cohortflow.sources.json_fields import fields_of
from tests.tables import write_table


def test_fields_of_nested_and_invalid_documents(spark, scratch):
    bodies = {  # made up for the test, some broken on purpose
        '{"a": 1, "b": {"c": [1, "x", {"d": null}]}, "a": "1"}': {
            ("a", "string"), ("b", "object"), ("b.c", "array"), ("b.c[]", "number"), ("b.c[]", "string"), ("b.c[]", "object"), ("b.c[].d", "null")},
        '{"\\u0061": true, "e": []}': {("a", "boolean"), ("e", "array")}, "{}": set(), '{"a": ' + "9" * 5000 + "}": {("a", "number")},
        '{"a": NaN}': None, '{"a": 1} 2': None, "[1]": None, '{"a": 1': None, "": None, None: None, "[" * 100_000: None}
    for body, fields in bodies.items():
        assert fields_of(body) == fields
    folder = write_table(scratch, "student_docs", [{"doc_id": i, "body": b, "stored_at": dt.datetime(2026, 1, 1)} for i, b in enumerate(bodies)])
    report = {(r["field"], r["json_type"]): (r["n_docs"], r["share"]) for r in documents.document_field_report(spark, folder).collect()}
    assert report[("a", "string")] == (1, 0.25) and report[("a", "boolean")] == (1, 0.25) and len(report) == 10
    assert documents.document_field_report(spark, write_table(f"{scratch}/none", "student_docs", [])).count() == 0

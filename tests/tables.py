"""Build small input tables for tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from cohortflow import schemas

_ARROW = {
    "LongType()": pa.int64(), "DoubleType()": pa.float64(), "StringType()": pa.string(),
    "TimestampNTZType()": pa.timestamp("us"), "DateType()": pa.date32(),
}


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[repr(f.dataType)]) for f in schemas.TABLES[table].fields])


def write_table(folder: str, table: str, rows: list[dict]) -> str:
    """Writes ``rows`` (missing keys are NULL) as ``<folder>/<table>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema(table)
    columns = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(columns, schema=schema), os.path.join(folder, f"{table}.parquet"))
    return folder


HOURS = ["Study_Hours_Per_Day", "Extracurricular_Hours_Per_Day", "Sleep_Hours_Per_Day",
         "Social_Hours_Per_Day", "Physical_Activity_Hours_Per_Day"]


def survey_rows(records: list[tuple], start: dt.datetime = dt.datetime(2026, 1, 5, 8, 0)) -> list[dict]:
    """Survey rows from (id, study, extra, sleep, social, physical, stress, gender, grades),
    received one minute apart in list order from one intake file."""
    out = []
    for i, rec in enumerate(records):
        sid, *hours, stress, gender, grades = rec
        row = {"Student_ID": sid, "Stress_Level": stress, "Gender": gender, "Grades": grades,
               "Source_File": "intake/2026-01-05/forms_01.csv",
               "Received_At": start + dt.timedelta(minutes=i)}
        row.update(dict(zip(HOURS, hours)))
        out.append(row)
    return out

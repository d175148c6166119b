"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortflow.plans import (activity, documents, grades, ingest, models, patterns, phases, refresh, relational, reports,
                              student_records)
from cohortflow.streaming import activity as stream_activity
from cohortflow.streaming import changes as stream_changes
from cohortflow.streaming import documents as stream_documents
from cohortflow.streaming import grades as stream_grades
from cohortflow.streaming import survey as stream_survey

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [relational, reports, activity, documents, grades, phases, refresh, ingest, models, patterns, student_records,
            stream_survey, stream_activity, stream_grades, stream_documents, stream_changes]


def all_jobs() -> dict[str, Job]:
    """Job name to function; each module lists its jobs in ``JOBS``."""
    return {name: getattr(module, name) for module in _MODULES for name in module.JOBS}

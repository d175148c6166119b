"""The anonymous release of the survey, on answers made up for the tests."""

from cohortflow.plans import reports
from tests.tables import survey_rows, write_table


def test_small_groups_are_merged_or_withheld(spark, scratch):
    answers = [(2.5, 7.0)] * 3 + [(3.5, 9.0)] * 2 + [(5.0, None)] * 2 + [(9.0, 1.0)] + [(25.0, 1.0)] * 5 + [(None, 1.0)] * 5
    forms = [(i, study, 1.0, 8.0, 2.0, 24.0, "Low", None, grade) for i, (study, grade) in enumerate(answers)]
    folder = write_table(scratch, "survey_records", survey_rows(forms))
    found = {(r["band_hours"], r["study_from"]): (r["n_students"], r["avg_grade"], r["physical_activity_from"])
             for r in reports.release_anonymous_survey(spark, folder).collect()}
    assert found == {(2, 2): (5, 7.8, 24)}
    found = {(r["band_hours"], r["study_from"]): (r["n_students"], r["avg_grade"])
             for r in reports.release_anonymous_survey(spark, folder, k=3).collect()}
    assert found == {(1, 2): (3, 7.0), (8, 0): (4, None)}
    assert reports.release_anonymous_survey(spark, write_table(f"{scratch}/none", "survey_records", [])).count() == 0

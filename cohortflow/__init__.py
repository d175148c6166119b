"""cohortflow: student-records analytics on Spark.

Turns flat survey forms, typed form lines, stored JSON documents, a change feed,
a daily activity log and grade reports into normalized tables, cohorts and
reports. Every job is a DataFrame plan: the work is partitioned and shuffled by
Spark, and nothing row-sized passes through the Spark driver.

Packages:
    sources    -- typed readers for the raw tables, JSON documents and text forms
    functions  -- column expressions (NaN handling, exact means, rounding, text)
    operators  -- reusable DataFrame operators (latest-row pick, gap-free ids,
                  key checks, row changes, layouts, sketches, models)
    plans      -- the batch jobs, one function per job
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

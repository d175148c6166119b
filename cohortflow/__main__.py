"""Run one job and write its result.

    python -m cohortflow <job> --data-dir DIR --output PATH [--format parquet|csv|json]
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py <job> ...

The session's ``spark.checkpoint.dir`` must name shared storage; pass
``--checkpoint-dir`` to set it when the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import sys

from cohortflow.jobs import all_jobs
from cohortflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="cohortflow", description="Run one cohortflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="where to write the job's result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables and checkpoints")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(f"cohortflow-{args.job}", master=args.master, conf=conf)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

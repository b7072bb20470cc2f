"""Run one of the ground segment's jobs and show its result, or list the jobs."""

from __future__ import annotations

import argparse
import inspect

from lakeloom.ground_segment.catalog import all_jobs
from lakeloom.session import build_session


def main() -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m lakeloom.ground_segment", description=__doc__
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="JOB", help="leave out to list the jobs"
    )
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    args = parser.parse_args()
    if not args.job:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if not args.data_dir:
        parser.error("a job needs DATA_DIR")
    result_df = jobs[args.job](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

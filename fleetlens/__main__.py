"""Run one job from the command line.

    python -m fleetlens JOB DATA_DIR [--output PATH] [--show N] [--master URL]

DATA_DIR holds fleet_lake.parquet, fleet_records.parquet and live_writes.parquet.
With --output the result is written as Parquet (the path must not exist yet);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from fleetlens import jobs
from fleetlens.session import build_session


def job_names() -> list[str]:
    """Every runnable job: public functions of the jobs module taking (spark, data_dir)."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

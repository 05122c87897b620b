"""Run one job from the command line.

    python -m factorlens value_quality_screen /data/screener --out /data/out/shortlist
    python -m factorlens full_refresh /data/screener --target /data/refreshed --n 50 --weights buy=3,sell=-4
    python -m factorlens screen_run jdbc:postgresql://host/screener --out jdbc:postgresql://host/screener --out-table shortlist
    python -m factorlens --list

The job reads its tables from a folder of Parquet tables or from a database;
its result is written to ``--out`` or, without it, its first rows are shown.
Later runs with the same ``--target`` go on with what earlier ones stored
there.  Submit it with spark-submit to run on a cluster;
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .schemas import DEFAULT_RATING_WEIGHTS
from .sources.sinks import write_jdbc


def available_jobs() -> dict:
    """Every public job of ``factorlens.jobs`` by name."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def rating_weights(text: str) -> dict[str, int]:
    """``buy=3,sell=-4`` as weights; ratings that are not named count nothing."""
    weights = dict.fromkeys(DEFAULT_RATING_WEIGHTS, 0)
    for part in text.split(","):
        name, _, value = part.partition("=")
        if name.strip() not in weights:
            raise argparse.ArgumentTypeError(f"unknown rating {name.strip()!r}; known are {', '.join(weights)}")
        weights[name.strip()] = int(value)
    return weights


#: options that are passed on to the jobs that have a parameter of this name
JOB_OPTIONS = {
    "target": (str, "folder whose tables this run reads and extends"),
    "run_id": (str, "name of this run in the history it is added to"),
    "snapshot_run_id": (str, "name of the snapshot run of a refresh"),
    "screen_run_id": (str, "name of the screen run of a refresh"),
    "n": (int, "companies on the shortlist"),
    "weights": (rating_weights, "what each analyst rating counts, such as buy=3,sell=-4"),
    "days": (lambda text: tuple(text.split(",")), "days of missed refreshes, such as 2024-12-08,2024-12-15"),
    "instant": (str, "time (UTC) as of which to screen"),
}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job, write or show its result."""
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m factorlens", description="Run one factorlens job.")
    parser.add_argument("job", nargs="?", choices=sorted(known), help="job to run")
    parser.add_argument("folder", nargs="?", help="folder of Parquet tables, or the jdbc: address of a database")
    parser.add_argument("--out", help="write the result here: a folder for Parquet, or the jdbc: address of a database")
    parser.add_argument("--out-table", help="table of the --out database (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they return")
    for name, (kind, text) in JOB_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=text)
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.folder:
        parser.error("a folder of tables is required")
    given = {name: getattr(args, name) for name in JOB_OPTIONS if getattr(args, name) is not None}
    foreign = given.keys() - inspect.signature(known[args.job]).parameters.keys()
    if foreign:
        parser.error(f"{args.job} does not take {', '.join(sorted(foreign))}")
    to_database = (args.out or "").startswith("jdbc:")
    if to_database != bool(args.out_table):
        parser.error("--out-table goes with an --out that is a jdbc: address")
    spark = SparkSession.builder.appName(f"factorlens {args.job}").getOrCreate()
    result = known[args.job](spark, args.folder, **given)
    if to_database:
        write_jdbc(result, args.out, args.out_table)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Run one job from the command line.

    python -m glyphdraw JOB DATA_DIR [--store FOLDER] [--show N] [--set NAME=VALUE ...]

``JOB`` is a job name such as ``char_distribution`` or ``generate_names``;
``--set`` passes keyword parameters (integers, floats and ``none`` are
converted).  The result is stored as a new version of ``--store`` or shown.
"""

from __future__ import annotations

import argparse

from glyphdraw.plans import archives, database, requests, sampling, sketches, statistics
from glyphdraw.session import build_session
from glyphdraw.sources.tables import replace_table
from glyphdraw.streaming import counts, lines, live
from glyphdraw.streaming import requests as request_streams

MODULES = (statistics, sampling, archives, requests, sketches, database, request_streams, lines, counts, live)


def find_job(name: str):
    """The public job function called ``name`` in one of the job modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    if text.lower() == "none":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    """Parse the command line, run the job and store or show its result."""
    parser = argparse.ArgumentParser(prog="glyphdraw", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--store", help="folder to store the result in (as a new version)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not storing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    spark = build_session(master=None if _has_master() else "local[*]")
    result = find_job(args.job)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.store:
        replace_table(result, args.store)
    else:
        result.show(args.show, truncate=False)


def _has_master() -> bool:
    from pyspark import SparkConf

    return SparkConf().contains("spark.master")


if __name__ == "__main__":
    main()

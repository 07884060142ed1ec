"""Run one job from the command line and write its result as Parquet.

    python -m kiln plans.ratings:catalogue_rating_distribution /data/tables /data/out/distribution
    PYTHONPATH=. spark-submit --master yarn kiln/__main__.py plans.climate:climate_report /data/tables /data/out/report

The job is named as ``<module under kiln>:<function>``; every job function takes
``(spark, folder)`` and returns a DataFrame.  ``--param name=value`` passes a keyword
argument (numbers are converted), and ``--mode`` picks the write mode: ``errorifexists``
(default; an existing output is never replaced), ``append`` or ``ignore``.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def resolve(job: str):
    """The function named ``<module>:<function>`` under the kiln package."""
    module_name, _, function = job.partition(":")
    if not function:
        raise SystemExit(f"name the job as <module>:<function>, got {job!r}")
    return getattr(importlib.import_module(f"kiln.{module_name}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kiln", description="Run one kiln job and write its result.")
    parser.add_argument("job", help="<module>:<function>, e.g. plans.ratings:rating_counts")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "ignore"])
    args = parser.parse_args(argv)

    from kiln.session import build_session

    fn = resolve(args.job)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"kiln {args.job}")
    result = fn(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tripmart.zip tripmart/run.py <job> <source_dir> <output_dir>
    python -m tripmart.run rides_by_weekday /data/bikeshare /out/rides_by_weekday

The session's ``spark.checkpoint.dir`` must name a shared folder; the
warehouse, exports and stream checkpoints are written under it.
"""

from __future__ import annotations

import argparse

from tripmart.jobs import analytics, documents, graph, models, streams, warehouse
from tripmart.session import build_session

MODULES = [warehouse, analytics, documents, graph, models, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session()
    job(spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()

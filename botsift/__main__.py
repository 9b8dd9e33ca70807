"""Command line: run the whole bot-detection run, one stage of it, or any job.

    python -m botsift run INPUTS OUT [--until STAGE]
    python -m botsift job NAME INPUTS [--show N]
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from botsift.plans import jobs, training
from botsift.plans.pipeline import STAGES, BotDetectionRun


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="botsift")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="the whole run, restartable; stops after --until")
    run.add_argument("inputs")
    run.add_argument("out")
    run.add_argument("--until", choices=STAGES, default="report")
    run.add_argument("--test-size", type=float, default=0.2)
    run.add_argument("--seed", type=int, default=1)
    job = sub.add_parser("job", help="one named job; prints its first rows")
    job.add_argument("name")
    job.add_argument("inputs")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("botsift").getOrCreate()
    if args.command == "run":
        r = BotDetectionRun(spark, args.inputs, args.out, args.test_size, args.seed)
        result = getattr(r, args.until)()
        if hasattr(result, "show"):
            result.show(truncate=False)
        logging.info("reused %s; wrote %s", r.reused, r.written)
    else:
        fn = getattr(jobs, args.name, None) or getattr(training, args.name)
        fn(spark, args.inputs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

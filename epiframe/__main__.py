"""Command-line entry point for training and scoring (``spark-submit -m epiframe`` or ``python -m epiframe``).

    python -m epiframe train-chisq --input DIR --output DIR [--fpr 0.05]
    python -m epiframe train-weighted --input DIR --output DIR
    python -m epiframe score-subjects --model DIR --subjects DIR --output DIR --checkpoint DIR

``--input`` is the folder holding ``case_records.parquet``; everything the
job writes (model, scored rows, report) goes under ``--output``.  ``score-subjects`` loads a saved
model and scores the subjects that have landed as Parquet since its last run on the same checkpoint.
"""

from __future__ import annotations

import argparse
import json

from epiframe.plans import training
from epiframe.session import build_session
from epiframe.sources.tables import read_case_records
from epiframe.streaming.subjects import stream_subject_scores


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="epiframe")
    sub = parser.add_subparsers(dest="command", required=True)
    chisq = sub.add_parser("train-chisq", help="train with chi-square slot selection")
    chisq.add_argument("--input", required=True)
    chisq.add_argument("--output", required=True)
    chisq.add_argument("--fpr", type=float, default=0.05)
    weighted = sub.add_parser("train-weighted", help="train the class-weighted model on every slot")
    weighted.add_argument("--input", required=True)
    weighted.add_argument("--output", required=True)
    scoring = sub.add_parser("score-subjects", help="score newly landed subjects with a saved model")
    for name in ("--model", "--subjects", "--output", "--checkpoint"):
        scoring.add_argument(name, required=True)
    args = parser.parse_args(argv)

    spark = build_session("epiframe")
    if args.command == "score-subjects":
        stream_subject_scores(spark, args.subjects, args.model, args.output, args.checkpoint)
        return 0
    if args.command == "train-chisq":
        result = training.train_chisq_job(spark, args.input, args.output, args.fpr)
    else:
        result = training.train_and_report(
            spark, read_case_records(spark, args.input), training.WEIGHTED_SPEC, args.output
        )
    print(json.dumps(result.__dict__))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Command line: ``python -m sparkmeans <input> <output> <k> <column>...``.

Clusters the comma-separated text files at ``<input>`` on the zero-based field positions given
(one position: 1D rules, several: nD rules), writes every valid line with ``,<cluster id>``
appended to ``<output>`` (ordered by cluster, then input order) and the model to
``<output>_model``.  The output may not equal, hold or lie inside the input.

With ``--model <path>`` nothing is fitted: the lines get the clusters of a model saved by an earlier
run with the same ``k`` and columns.
"""

from __future__ import annotations

import argparse
import sys

from sparkmeans.plans.fit import Round
from sparkmeans.plans.labelled_files import cluster_lines, label_new_lines
from sparkmeans.session import build_session
from sparkmeans.sources.lines import read_text_lines


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="sparkmeans", description=__doc__.splitlines()[0])
    parser.add_argument("input", help="text file or folder of comma-separated lines")
    parser.add_argument("output", help="folder for the labelled lines (replaced)")
    parser.add_argument("k", type=int, help="number of clusters")
    parser.add_argument("columns", type=int, nargs="+", help="zero-based field positions")
    parser.add_argument("--max-iter", type=int, default=300)
    parser.add_argument("--model", default=None, help="label with this saved model instead of fitting one")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.k < 1:
        parser.error("k must be at least 1")
    if any(c < 0 for c in args.columns):
        parser.error("columns must be zero or positive")
    return args


def print_round(step: Round) -> None:
    centers = "; ".join(f"{cid}: " + ",".join(repr(v) for v in center) for cid, center in step.centers)
    print(f"round {step.round} shift={step.shift} {centers}" if step.round else f"seeds {centers}")


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("sparkmeans").getOrCreate()
    lines = read_text_lines(spark, args.input)
    if args.model:
        label_new_lines(spark, lines, args.columns, args.model, args.output, input_path=args.input)
        return 0
    model, _ = cluster_lines(spark, lines, args.columns, args.k, args.output,
                             input_path=args.input, max_iter=args.max_iter, on_round=print_round)
    for cid, center in model.centers:
        print(cid, ",".join(repr(v) for v in center))
    print(f"rounds={model.rounds} converged={model.converged}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

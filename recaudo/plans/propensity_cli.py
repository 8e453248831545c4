"""Command-line entry point of the payment-propensity model.

Reads the pipe-separated enriched export written by the enrichment job,
trains the baseline and prints the label profile, the model input shape,
the coefficients and the hold-out metrics; ``--scores`` also writes the
scored test rows as Parquet::

    python -m recaudo.plans.propensity_cli --enriched /data/out/enriched_pipe
"""

from __future__ import annotations

import argparse
import json

from recaudo.plans.jobs import ENRICHED_TYPES, run_propensity
from recaudo.session import build_session, remove_work_paths
from recaudo.sources.delimited import read_export


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--enriched", required=True, help="pipe-separated enriched export")
    parser.add_argument("--scores", help="folder for the scored test rows (Parquet)")
    parser.add_argument("--test-fraction", type=float, default=0.3)
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master, "recaudo-propensity")
    header = spark.read.option("header", "true").option("sep", "|").csv(args.enriched).columns
    enriched = read_export(spark, args.enriched, ENRICHED_TYPES, sep="|", columns=header)
    run = run_propensity(enriched, args.test_fraction, args.seed)
    if args.scores:
        run.scores.write.mode("overwrite").parquet(args.scores)
    print(json.dumps({
        "label_distribution": [r.asDict() for r in run.label_distribution.collect()],
        "model_input_shape": run.input_shape,
        "coefficients": [r.asDict() for r in run.coefficients.collect()],
        "metrics": [r.asDict() for r in run.metrics.collect()],
    }, default=str))
    remove_work_paths(spark)


if __name__ == "__main__":
    main()

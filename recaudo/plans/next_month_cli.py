"""Score every obligation by its probability of a payment next month.

Reads the month-end snapshots and the payments and writes the scores as
Parquet. ``--backtest`` also writes how well past months were predicted,
``--explanations`` what makes up each score and ``--thresholds`` how well each
threshold tells who pays::

    python -m recaudo.plans.next_month_cli --tables /data/cartera --output /data/scores
"""

from __future__ import annotations

import argparse

from recaudo.plans.next_month import (decision_thresholds, next_month_propensity, propensity_backtest,
                                      score_explanations)
from recaudo.plans.snapshots import monthly_features_job
from recaudo.session import build_session, materialize, remove_work_paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with the Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the scores (Parquet)")
    parser.add_argument("--backtest", help="folder for the backtest (Parquet)")
    parser.add_argument("--explanations", help="folder for the parts of each score (Parquet)")
    parser.add_argument("--thresholds", help="folder for the table of thresholds (Parquet)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master, "recaudo-next-month")
    monthly = materialize(monthly_features_job(spark, args.tables), "monthly-features")
    next_month_propensity(monthly).write.mode("overwrite").parquet(args.output)
    if args.backtest:
        propensity_backtest(monthly).coalesce(1).write.mode("overwrite").parquet(args.backtest)
    if args.explanations:
        score_explanations(monthly).write.mode("overwrite").parquet(args.explanations)
    if args.thresholds:
        decision_thresholds(monthly).coalesce(1).write.mode("overwrite").parquet(args.thresholds)
    remove_work_paths(spark)


if __name__ == "__main__":
    main()

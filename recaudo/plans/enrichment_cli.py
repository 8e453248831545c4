"""Command-line entry point of the enrichment job.

Reads either a folder of Parquet tables (``--tables``) or the three raw
delimited extracts (``--obligations``, ``--payments``, ``--phones``), and
writes the enriched table, its comma export and its pipe export below
``--output``::

    python -m recaudo.plans.enrichment_cli --tables /data/cartera --output /data/out
    python -m recaudo.plans.enrichment_cli --obligations EVOLUCION.txt \\
        --payments PAGOS.txt --phones TELEFONOS.txt --output /data/out
"""

from __future__ import annotations

import argparse
import json
from functools import reduce

from pyspark.sql import DataFrame

from recaudo.plans.jobs import run_enrichment
from recaudo.session import build_session, remove_work_paths
from recaudo.sources import delimited, tables
from recaudo.sources.delivered import OBLIGATIONS_FILE, PAYMENTS_FILE, PHONES_FILE, rejected_extract_lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder with obligaciones, pagos, telefonos Parquet tables")
    parser.add_argument("--obligations", help="tab-separated Latin-1 obligations extract")
    parser.add_argument("--payments", help="pipe-separated Latin-1 payments extract")
    parser.add_argument("--phones", help="tab-separated Latin-1 phones extract")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master, "recaudo-enrichment")
    n_rejected = 0
    if args.tables:
        ob = tables.obligations(spark, args.tables)
        pay = tables.payments(spark, args.tables)
        ph = tables.phones(spark, args.tables)
    elif args.obligations and args.payments and args.phones:
        ob = delimited.read_obligations(spark, args.obligations)
        pay = delimited.read_payments(spark, args.payments)
        ph = delimited.read_phones(spark, args.phones)
        extracts = {OBLIGATIONS_FILE: args.obligations, PAYMENTS_FILE: args.payments, PHONES_FILE: args.phones}
        rejected = reduce(DataFrame.unionByName, [
            rejected_extract_lines(spark, path, kind) for kind, path in extracts.items()])
        rejected.write.mode("overwrite").parquet(f"{args.output}/rejected_lines")
        n_rejected = spark.read.parquet(f"{args.output}/rejected_lines").count()
    else:
        parser.error("give --tables or all of --obligations, --payments and --phones")
    phone_col = "telefono_1" if args.tables else "telefono"
    run = run_enrichment(ob, pay, ph, args.output, phone_col=phone_col)
    print(json.dumps({"rows_with_payment": run.paid_rows,
                      "paid_preview": run.paid_preview,
                      "business_preview": run.business_preview,
                      "rejected_lines": n_rejected,
                      "exports": [run.csv_path, run.pipe_path]}, default=str, ensure_ascii=False))
    remove_work_paths(spark)


if __name__ == "__main__":
    main()

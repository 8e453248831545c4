"""Command-line entry point of the per-delivery processing.

Reads a folder of deliveries (``<root>/<delivery>/EVOLUCION.txt``,
``PAGOS.txt``, ``TELEFONOS.txt``), validates every file's header, quarantines
over-long lines, enriches each valid delivery on its own and writes below
``--output``: the enriched rows (Parquet, and comma and pipe exports per
delivery), the per-file load report and the rejected lines::

    python -m recaudo.plans.deliveries_cli --deliveries /landing/entregas --output /data/out
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import functions as F

from recaudo.plans.deliveries import run_delivery_enrichment
from recaudo.session import build_session, remove_work_paths
from recaudo.sources.delivered import lines_from_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--deliveries", required=True, help="folder holding one folder per delivery")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master, "recaudo-deliveries")
    run = run_delivery_enrichment(lines_from_files(spark, args.deliveries), args.output)
    totals = run.report.agg(F.count("*").alias("files"), F.count_if("valido").alias("valid_files"), *[
        F.sum(c).alias(c) for c in ("lineas", "vacias", "filas", "rechazadas", "cortas")]).first()
    print(json.dumps({"totals": totals.asDict(), "load_report": f"{args.output.rstrip('/')}/load_report",
                      "exports": [run.csv_path, run.pipe_path]}, default=str))
    remove_work_paths(spark)


if __name__ == "__main__":
    main()

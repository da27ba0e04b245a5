"""Ad hoc metric queries from the command line.

    python -m opsmeter.plans.query SOURCE_DIR MODEL \
        --dimensions usage_month,workspace_name --measures list_cost_usd,usage_records \
        [--where "billing_origin_product = 'JOBS'"] [--order "-list_cost_usd"] \
        [--output PATH] [--show N]

``MODEL`` is a base or published name (``billing_usage`` or
``billing_usage_metrics``).  ``--list`` prints the model's dimensions and
measures.  A filter may use any dimension attribute; name the edges it reads
with ``--where-needs``.  ``--order`` takes measure or dimension names,
``-name`` for descending.  The result is written as Parquet to ``--output``,
or the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import functions as F

from opsmeter.models import model as find_model
from opsmeter.plans.model import metric_query
from opsmeter.sources.tables import Tables


def _names(text: str | None) -> list[str]:
    return [n.strip() for n in (text or "").split(",") if n.strip()]


def _order(names: list[str]):
    return [F.col(n[1:]).desc_nulls_last() if n.startswith("-") else F.col(n).asc_nulls_last()
            for n in names]


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opsmeter.plans.query", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("source")
    parser.add_argument("model")
    parser.add_argument("--dimensions", default="")
    parser.add_argument("--measures", default="")
    parser.add_argument("--where")
    parser.add_argument("--where-needs", default="")
    parser.add_argument("--order", default="")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    m = find_model(args.model)
    if args.list:
        for kind, fields in (("dimension", m.dimensions), ("measure", m.measures)):
            for f in fields:
                print(f"{kind}\t{f.name}\t{f.display}\t{f.comment}")
        return 0

    from opsmeter.session import create_session

    spark = create_session("opsmeter-query")
    result = metric_query(Tables.from_dir(spark, args.source), m, _names(args.dimensions),
                          _names(args.measures), where=args.where,
                          where_needs=_names(args.where_needs),
                          order_by=_order(_names(args.order)))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line for the scheduled jobs, for ``spark-submit`` or any orchestrator.

Examples::

    spark-submit clientele/cli.py scoring --tables s3://crm/snapshot --ledger s3://crm/job_results \\
        --outbox s3://crm/outbox --run-id scoring-2026-06-01
    spark-submit clientele/cli.py audit --tables s3://crm/snapshot \\
        --ledger s3://crm/job_results --next-ledger s3://crm/job_results-2026-06-02

``scoring``, ``merge`` and ``enrich`` append to the ledger and the outbox.  ``audit``,
``features`` and ``daily-audit`` write the next ledger snapshot to ``--next-ledger``,
reading the current one from ``--ledger``; so does ``unread``, which shows all unread
results with their payloads and marks them as read.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clientele", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=["scoring", "merge", "enrich", "audit", "features",
                                   "daily-audit", "unread"])
    p.add_argument("--tables", required=True, help="folder of collection tables")
    p.add_argument("--ledger", required=True, help="results ledger folder")
    p.add_argument("--outbox", help="outbox folder (scoring, merge, enrich)")
    p.add_argument("--next-ledger", help="new snapshot folder (audit, features, daily-audit)")
    p.add_argument("--run-id", help="run id; a rerun with the same id adds nothing")
    p.add_argument("--legacy", action="store_true", help="legacy rules")
    return p


def main(argv: list[str] | None = None) -> int:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from clientele.plans import audit, dedup, enrich, results, scoring
    from clientele.plans.common import Outputs
    from clientele.session import DEFAULT_CONF, checkpoint_root

    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"clientele-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    if args.job in ("scoring", "merge", "enrich"):
        if args.legacy and args.job == "merge":
            raise SystemExit("merge has no legacy rules")
        if not (args.outbox and args.run_id):
            raise SystemExit("--outbox and --run-id are required for this job")
        outputs = Outputs(ledger=args.ledger, outbox=args.outbox)
        run = {"scoring": scoring.run_customer_scoring, "merge": dedup.run_merge_customers,
               "enrich": enrich.run_fill_company_info}[args.job]
        legacy = {"legacy": True} if args.legacy else {}
        n = run(spark, args.tables, outputs, args.run_id, **legacy).count()
    else:
        if not args.next_ledger:
            raise SystemExit("--next-ledger is required for this job")
        if args.job == "audit":
            out = audit.run_integration_emptiness(spark, args.tables, args.next_ledger,
                                                  legacy=args.legacy, ledger=args.ledger)
        elif args.job == "features":
            out = audit.run_feature_suggestion(spark, args.tables, args.next_ledger,
                                               ledger=args.ledger)
        elif args.job == "unread":
            out = results.run_unread_results(spark, args.tables, args.next_ledger, ledger_path=args.ledger)
            out.show(truncate=False)
        else:
            out = audit.run_daily_audit(spark, args.tables, args.next_ledger, ledger=args.ledger)
        n = out.count()
    print(f"{args.job}: {n} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

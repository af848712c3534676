"""Writes the proposals of the jobs back into the CRM tables.

Scoring, duplicate detection and enrichment only propose.  This job accepts
all they propose on one snapshot of the tables: it lists every changed value
and writes the changed tables as the next snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import changes as ops
from clientele.plans import dedup, enrich, scoring
from clientele.plans.common import tables
from clientele.session import new_work_dir
from clientele.sources.collections import collection_path, ensure_apart

#: Collections that proposals change, with the type of each field that may change.
CHANGED_FIELDS = {
    "customers": {"profileScore": "int", "status": "string"},
    "companies": {"avatar": "string", "description": "string"},
    "conformities": {"mainTypeId": "string", "relTypeId": "string"},
}


def run_apply_results(spark: SparkSession, tables_dir: str, next_dir: str) -> DataFrame:
    """Accepts all proposals on ``tables_dir`` and writes the changed collections to ``next_dir``.

    Returns the changes, one row per changed value.  They are final before
    anything is written.  ``next_dir`` must be a new folder; collections that
    no proposal changes are not copied.
    """
    ensure_apart(tables_dir, next_dir)
    source = tables(spark, tables_dir)
    now = {name: source.open(name) for name in CHANGED_FIELDS}
    absent = [name for name, df in now.items() if df is None]
    if absent:
        raise LookupError(f"no collection {', '.join(absent)} in {tables_dir}")
    changes = (ops.score_changes(scoring.changed_scores(spark, tables_dir))
               .unionByName(ops.merge_changes(dedup.duplicate_members(spark, tables_dir), now["customers"],
                                              now["conformities"]))
               .unionByName(ops.company_changes(enrich.enrichment_results(spark, tables_dir), now["companies"]))
               .checkpoint(eager=True))
    for name, fields in CHANGED_FIELDS.items():
        changed = ops.with_changes(now[name], changes, name, fields)
        changed.write.mode("errorifexists").parquet(collection_path(next_dir, name))
    return changes


def apply_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that changes when all proposals are accepted; the next tables go to a fresh folder."""
    return run_apply_results(spark, tables_dir, new_work_dir(spark, "next_tables"))

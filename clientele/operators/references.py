"""References between collections, and those that lead nowhere.

A link or a setting that names a missing record raises no error anywhere: scoring
counts it and the configuration audit misses it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The collection that each type of record in a link names.
LINKED = {"customer": "customers", "company": "companies", "deal": "deals", "ticket": "tickets", "task": "tasks"}


def _reference(field: str, target: Column, value: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), target.alias("target"), value.alias("missing_id"))


def references(conformities: DataFrame, integrations: DataFrame, channels: DataFrame) -> DataFrame:
    """Every reference as ``(collection, _id, field, target, missing_id)``, whether or not it leads somewhere.

    NULL and empty ids refer to nothing, and link types other than those of
    ``LINKED`` name no known collection; neither gives a row.
    """
    def target(kind: str) -> Column:
        return F.coalesce(*[F.when(F.col(kind) == k, F.lit(name)) for k, name in LINKED.items()])

    found = {
        "conformities": (conformities, F.array(_reference("mainTypeId", target("mainType"), F.col("mainTypeId")),
                                               _reference("relTypeId", target("relType"), F.col("relTypeId")))),
        "integrations": (integrations, F.array(_reference("brandId", F.lit("brands"), F.col("brandId")))),
        "channels": (channels, F.transform(F.array_distinct("integrationIds"),
                                           lambda i: _reference("integrationIds", F.lit("integrations"), i))),
    }
    rows = [df.select(F.lit(name).alias("collection"), "_id", F.inline(refs)) for name, (df, refs) in found.items()]
    return reduce(DataFrame.unionByName, rows).where(F.col("target").isNotNull() & (F.col("missing_id") != ""))


def broken_references(refs: DataFrame, collections: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of ``refs`` whose id no row of the target collection has.

    Ids are looked up once each, however often they are referred to, and only
    missing ones meet the references again.
    """
    known = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("target"), F.col("_id").alias("missing_id"))
                                           for name, df in collections.items()])
    missing = refs.select("target", "missing_id").distinct().join(known, ["target", "missing_id"], "left_anti")
    return refs.join(missing, ["target", "missing_id"]).select("collection", "_id", "field", "target", "missing_id")

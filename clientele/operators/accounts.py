"""Activity of companies, their own and that of their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"deal": "deals", "ticket": "tickets", "task": "tasks"}
#: Registers of a sketch, as a power of two: counts are off by 1.6% (standard error).
SKETCH_SIZE = 12


def company_customers(companies: DataFrame, customers: DataFrame, conformities: DataFrame) -> DataFrame:
    """Distinct ``(company_id, customer_id)`` that links join in either direction; both must exist."""
    forth = conformities.where("mainType = 'company' AND relType = 'customer'").select(
        F.col("mainTypeId").alias("company_id"), F.col("relTypeId").alias("customer_id"))
    back = conformities.where("mainType = 'customer' AND relType = 'company'").select(
        F.col("relTypeId").alias("company_id"), F.col("mainTypeId").alias("customer_id"))
    return (forth.unionByName(back).distinct()
            .join(companies.select(F.col("_id").alias("company_id")), "company_id", "left_semi")
            .join(customers.select(F.col("_id").alias("customer_id")), "customer_id", "left_semi"))


def account_activity(companies: DataFrame, customers: DataFrame, conformities: DataFrame) -> DataFrame:
    """``(_id, customers, deals, tickets, tasks)`` per company, also without links.

    A deal, ticket or task counts once, however many of the company's customers
    share it.  Listing what each customer brings to each company would
    multiply their links, so each record's links are sketched once
    (HyperLogLog) and companies unite sketches.  Customers are counted exactly.
    """
    members = company_customers(companies, customers, conformities)
    # ids are hashed, since sketches skip empty texts
    sketches = (conformities.where(F.col("mainType").isin("company", "customer") & F.col("relType").isin(*KINDS)
                                   & F.col("relTypeId").isNotNull())
                .groupBy("mainType", "mainTypeId")
                .agg(*[F.hll_sketch_agg(F.when(F.col("relType") == kind, F.xxhash64("relTypeId")), SKETCH_SIZE).alias(name)
                       for kind, name in KINDS.items()]))
    sources = (companies.select(F.col("_id").alias("company_id"), F.lit("company").alias("mainType"), F.col("_id").alias("mainTypeId"))
               .unionByName(members.select("company_id", F.lit("customer").alias("mainType"),
                                           F.col("customer_id").alias("mainTypeId"))))
    totals = (sources.join(sketches, ["mainType", "mainTypeId"]).groupBy(F.col("company_id").alias("_id"))
              .agg(*[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(name) for name in KINDS.values()]))
    sizes = members.groupBy(F.col("company_id").alias("_id")).agg(F.count(F.lit(1)).alias("customers"))
    return (companies.select("_id").join(sizes, "_id", "left").join(totals, "_id", "left")
            .select("_id", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    *[F.coalesce(name, F.lit(0.0)).alias(name) for name in KINDS.values()]))

"""Reading named collections under a declared schema.

A collection is one table in a folder of tables (``<root>/<name>.parquet`` by
default).  Reading applies the job's declared schema, so only the declared
fields are scanned (the Parquet reader prunes the rest) and a declared field
the table lacks is NULL.  A missing collection raises unless the caller
allows it, in which case it reads as an empty table.  ``Catalog`` reads the
collections of a catalog's database in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def collection_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a collection inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def error_condition(err: AnalysisException) -> str | None:
    return (getattr(err, "getCondition", None) or getattr(err, "getErrorClass"))()


def read_collection(spark: SparkSession, root: str, name: str, schema: T.StructType,
                    *, missing_ok: bool = False, view: bool = False,
                    fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Read collection ``name`` from ``root`` under ``schema``.

    ``missing_ok`` turns a missing collection into an empty table; any other
    read error still fails.  ``view`` also exposes the result to SQL under
    the collection's name, as the jobs' SQL expects.  ``fmt`` and
    ``options`` select any Spark source (``json`` files, for instance).
    """
    path = collection_path(root, name, fmt)
    try:
        reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
        # partition columns read last; keep the declared order
        df = reader.load(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if not (missing_ok and error_condition(err) == "PATH_NOT_FOUND"):
            raise
        df = spark.createDataFrame([], schema)
    if view:
        df.createOrReplaceTempView(name)
    return df


class Tables:
    """A folder of collections read under declared schemas.

    Holding the reader in one object lets a job read all its inputs from one
    snapshot (one folder) and keeps paths out of the operators.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 collection_options: dict[str, dict[str, str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self.collection_options = dict(collection_options or {})

    def options_for(self, name: str) -> dict[str, str]:
        """The common read options, overridden by those of collection ``name``."""
        return self.options | self.collection_options.get(name, {})

    def read(self, name: str, schema: T.StructType, *, missing_ok: bool = False,
             view: bool = False) -> DataFrame:
        return read_collection(self.spark, self.root, name, schema, missing_ok=missing_ok,
                               view=view, fmt=self.fmt, options=self.options_for(name))

    def open(self, name: str) -> DataFrame | None:
        """Collection ``name`` with all fields it has, or None if it does not exist."""
        reader = self.spark.read.format(self.fmt).options(**self.options_for(name))
        return _if_found(lambda: reader.load(self.path(name)))

    def path(self, name: str) -> str:
        return collection_path(self.root, name, self.fmt)


class Catalog:
    """The collections of a database in a Spark catalog, addressed by name."""

    def __init__(self, spark: SparkSession, database: str,
                 collection_options: dict[str, dict[str, str]] | None = None):
        self.spark = spark
        self.database = database
        self.collection_options = dict(collection_options or {})

    def open(self, name: str) -> DataFrame | None:
        """Collection ``name`` with all fields it has, or None if it does not exist."""
        reader = self.spark.read.options(**self.collection_options.get(name, {}))
        return _if_found(lambda: reader.table(f"{self.database}.{name}"))

    def read(self, name: str, schema: T.StructType, *, missing_ok: bool = False,
             view: bool = False) -> DataFrame:
        """Collection ``name`` under ``schema``: undeclared fields are dropped, missing ones NULL."""
        df = self.open(name)
        if df is None:
            if not missing_ok:
                raise LookupError(f"no collection {name} in {self.database}")
            df = self.spark.createDataFrame([], schema)
        df = df.select(*[(df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
        if view:
            df.createOrReplaceTempView(name)
        return df


def _if_found(load: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``load`` reads, or None if it is not there; any other read error is raised."""
    try:
        df = load()
        df.schema  # resolves the name, so a missing table shows here
        return df
    except AnalysisException as err:
        if error_condition(err) in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            return None
        raise


def ensure_apart(source: str, target: str) -> None:
    """Refuses a ``target`` folder that lies in ``source`` or holds it: a snapshot never touches what is read."""
    src, dst = source.rstrip("/") + "/", target.rstrip("/") + "/"
    if dst.startswith(src) or src.startswith(dst):
        raise ValueError("the next snapshot must not overlap the tables being read")

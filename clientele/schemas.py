"""Declared schemas of the collections, one per reading job.

Every job reads a collection under its own narrow schema: declared fields
are kept, others dropped, and a declared field the table lacks reads as
NULL.  All fields are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
_MAP = T.MapType(T.StringType(), T.StringType(), True)
_ARR = T.ArrayType(T.StringType(), True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# customers as the scoring job reads them
CUSTOMER_SCORING = _struct(
    ("_id", S), ("profileScore", T.IntegerType()), ("firstName", S),
    ("lastName", S), ("primaryPhone", S), ("primaryEmail", S),
    ("visitorContactInfo", _MAP))

# customers as duplicate detection reads them
CUSTOMER_MERGING = _struct(
    ("_id", S), ("firstName", S), ("lastName", S), ("avatar", S), ("status", S))

# customers as identity matching reads them
CUSTOMER_CONTACTS = _struct(
    ("_id", S), ("primaryEmail", S), ("primaryPhone", S), ("visitorContactInfo", _MAP), ("status", S))

CONFORMITIES = _struct(
    ("_id", S), ("mainType", S), ("mainTypeId", S), ("relType", S), ("relTypeId", S))

COMPANIES = _struct(("_id", S), ("avatar", S), ("links", _MAP))

CHANNELS = _struct(("_id", S), ("integrationIds", _ARR), ("memberIds", _ARR))

BRANDS = _struct(("_id", S), ("name", S))

INTEGRATIONS = _struct(("_id", S), ("name", S), ("brandId", S))

# collections that the feature check only counts
ID_ONLY = _struct(("_id", S))

# records whose age counts
DATED = _struct(("_id", S), ("createdAt", T.TimestampNTZType()))

CRAWL = _struct(("url", S), ("fetched_at", T.TimestampNTZType()),
                ("status", T.IntegerType()), ("html", S))

IMAGES = _struct(("origin", S), ("height", T.IntegerType()), ("width", T.IntegerType()),
                 ("nChannels", T.IntegerType()), ("mode", T.IntegerType()),
                 ("data", T.BinaryType()))

# avatar files as downloaded, not yet decoded
AVATAR_FILES = _struct(("url", S), ("contentType", S), ("content", T.BinaryType()))

# the results ledger: roots have a NULL parent_id, children point at a root
LEDGER = _struct(("_id", S), ("parent_id", S), ("type", S), ("data", S),
                 ("is_notified", T.BooleanType()), ("created_at", T.TimestampNTZType()))

# queue messages waiting to be delivered
OUTBOX = _struct(("message_id", S), ("queue", S), ("body", S))
# the same as stored, with the time of writing
STORED_OUTBOX = T.StructType([*OUTBOX.fields, T.StructField("written_at", T.TimestampType())])

# collections that are only counted or linked to
COUNTED = ("deals", "tasks", "tickets", "engage_messages", "knowledgebase_article", "response_templates",
           "email_templates", "scripts", "tags")

# every collection and field that the jobs read
JOB_FIELDS = {
    "customers": tuple(dict.fromkeys(CUSTOMER_SCORING.names + CUSTOMER_MERGING.names)),
    "conformities": tuple(CONFORMITIES.names),
    "companies": tuple(COMPANIES.names),
    "channels": tuple(CHANNELS.names),
    "brands": tuple(BRANDS.names),
    "integrations": tuple(INTEGRATIONS.names),
} | {name: tuple(ID_ONLY.names) for name in COUNTED}

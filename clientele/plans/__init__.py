"""End-to-end jobs over a folder of collection tables.

Each module exposes the building blocks of one domain as functions of
``(spark, tables_dir)`` returning a DataFrame, plus a ``run_*`` job that also
writes the ledger and outbox.  DuckDB SQL over views named after the
collections sits beside the queries whose results it states; the tests
compare the two.
"""

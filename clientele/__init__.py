"""clientele: CRM analytics jobs expressed as Spark DataFrame plans.

The package scores customers on profile completeness and linked activity,
finds duplicate customers by name and avatar picture, proposes logos and
descriptions for companies from their crawled home pages, audits channel
and brand configuration, checks which product features are unused, and
keeps every finding in a results ledger with a notification outbox.

Layout:

* ``sources``   -- reading collections, images, crawled pages; ledger and outbox I/O
* ``functions`` -- column expressions and the one Arrow UDF (HTML metadata)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- end-to-end jobs over a directory of collection tables
* ``streaming`` -- incremental versions of the counting and crawl jobs
"""

__version__ = "0.1.0"

"""parley: Spark DataFrame operators for enriching lead and hotel topics with language models.

Subpackages:

* ``functions``  column expressions (sanitising, strict JSON, chat replies)
* ``sources``    tables, topics and write-once stage tables
* ``operators``  DataFrame -> DataFrame steps (intake, lookups, tools, inference, analytics)
* ``plans``      whole jobs over a tables directory
* ``streaming``  the same jobs as restartable Structured Streaming queries
"""

__version__ = "0.1.0"

"""Sentiment and trend analytics on short social posts, built on Spark.

The package scores post text with a word lexicon, a model trained with Spark ML
or a model the caller supplies; summarises positive and negative shares;
measures accuracy against labelled posts; ranks trending hashtags over sliding
windows; follows the sentiment of posts that mention a keyword; and ingests a
raw JSON feed. Every job is a lazy ``DataFrame`` plan, the same for batch tables
and Structured Streaming sources wherever the semantics allow.

Layout:

* ``sources``   - table readers with declared schemas, document collections,
  CSV / JSON export and stream sources.
* ``functions`` - column expressions: hashtags, lexicon scores, percentages,
  timestamp parsing.
* ``operators`` - reusable DataFrame operators: de-duplication, sliding and
  hopping windows, top-k per group, metric rows.
* ``plans``     - the batch jobs, one function per job.
* ``streaming`` - the streaming jobs and their sinks.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

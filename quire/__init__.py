"""quire: Spark jobs for a scholarly-article recommender.

The package turns landed PubMed and arXiv responses and the article topic into
bronze, silver and gold article tables, maintains the reader tables, and
computes reader statistics, text and vector search, profiles, recommendations
and their evaluation.  Every job is a composition of DataFrame operators.

Layout:

* ``sources``    readers for stored tables, fetch payloads and topic messages
* ``functions``  column expressions: text cleaning, analysis, dates, vectors
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a folder of tables, one per result
* ``streaming``  checkpointed Structured Streaming versions of the loads
"""

__all__ = ["session"]

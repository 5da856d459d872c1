"""commonground: community-overlap analytics on Apache Spark.

Given a large table of who posted where, the library answers how many active
members every pair of communities shares and how large each community is, plus
the ingest, cleaning, profiling, graph and streaming jobs around that question.
Everything is expressed as lazy DataFrame plans; the caller owns the session.
"""

__all__ = ["schema", "session"]

"""vantage: Spark-native jobs for places, bike trips, chat streams and movie ratings.

The package is a set of DataFrame-to-DataFrame functions:

* ``vantage.functions`` — Column expressions (great-circle distance, point in
  polygon, CSV field splitting, sender names, exact rounding).
* ``vantage.sources`` — readers that turn raw tables into typed DataFrames and
  quarantine what cannot be read, plus writers for map layers and topics.
* ``vantage.operators`` — the relational work: aggregates, joins, rankings,
  pair searches, similarity graphs and rating models.
* ``vantage.streaming`` — Structured Streaming jobs over a message topic.
* ``vantage.plans`` — end-to-end jobs that read a folder of tables by name,
  run the operators and write their side outputs.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

"""courtline: player-projection analytics on Apache Spark.

Cleans box-score logs, builds lag, rolling and sequence features, trains and
scores projection models as Spark jobs, compares projections with sportsbook
lines and keeps an accuracy ledger.  Every job is a ``DataFrame -> DataFrame``
function; ``courtline.plans.jobs`` binds them to a folder of landed tables.
"""

__all__ = ["session", "sources", "functions", "operators", "models", "plans", "streaming"]

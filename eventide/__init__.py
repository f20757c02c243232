"""eventide: event-stream analytics on Spark SQL and Structured Streaming.

Every operator is a function from DataFrame to DataFrame (or to a configured
stream writer where Spark forces one).  Time and arrival order are explicit
columns, so the same operator runs on a bounded table and, where Spark allows,
on a stream.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

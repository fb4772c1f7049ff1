"""sensorflow: keyed sensor time-series analytics on Spark, in batch and streaming form.

Operators are plain functions from DataFrame to DataFrame that compose with
``DataFrame.transform``.  Order-dependent operators take the arrival order from an
explicit ``seq`` column, so results do not depend on partitioning or parallelism.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks", "session"]

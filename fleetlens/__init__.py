"""fleetlens: network-telemetry analytics as composable Spark DataFrame operators.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark
expressions, so the same code runs in batch and in Structured Streaming and scales
with the cluster. ``fleetlens.plans`` holds ready-made jobs that read a folder of
telemetry tables and return one result each.
"""

__version__ = "0.1.0"

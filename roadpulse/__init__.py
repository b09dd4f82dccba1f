"""roadpulse: road-traffic telemetry and roadside-sensor analytics on Spark.

The same DataFrame operators run over archived message logs (batch) and over
live topics (Structured Streaming).  Sub-packages:

* ``functions`` - scalar Column helpers (timestamp parsing, JSON encoding, ...)
* ``operators`` - DataFrame -> DataFrame transforms (parsing, validation,
  window metrics, sensor roll-ups, alerts, monitoring, congestion model)
* ``sources`` / ``sinks`` - reading tables, topics and drops; writing topics,
  partitioned files and JDBC tables
* ``streaming`` - long-running streaming jobs built from the operators
* ``plans`` - ready-made jobs over a folder of tables, one per report
"""

__all__ = ["schemas", "session"]

"""roadpulse: Spark jobs and reports for road-sensor traffic readings.

Readings are published as JSON messages, routed and landed as JSON lines by
event date and zone, and summarised into daily, hourly and all-time means of
vehicle count, speed and occupancy, in batch or continuously with Structured
Streaming.

Modules:

- :mod:`roadpulse.functions` - column expressions (event-time parsing, the
  message codec, measures).
- :mod:`roadpulse.operators` - DataFrame-to-DataFrame operators shared by batch
  and streaming (routing, means, road lookups, quality reports, KPI history).
- :mod:`roadpulse.sources` - tables, the broker topic, the raw layer and the
  file and SQL sinks.
- :mod:`roadpulse.streaming` - continuous ingest and continuously updated means.
- :mod:`roadpulse.plans` - end-to-end jobs and reports over a tables folder.
"""

__version__ = "0.1.0"

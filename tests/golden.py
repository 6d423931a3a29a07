"""Small hand-made readings with known results.

Nine readings cover hour, midnight and rush-hour boundaries, times with and
without a fraction, an exact duplicate (rows 6 and 7), a null zone, and a road
whose only speed is null.  The readings are made up for the tests; ids are short labels.
"""

from __future__ import annotations

from roadpulse.schema import LANDED_SCHEMA, READING_SCHEMA

GOLDEN_READINGS = [
    ("S1", "R1", "avenue", "Z1", 40, 20.5, 60, "2024-03-04T07:00:00"),
    ("S2", "R1", "avenue", "Z1", 50, 30.5, 75, "2024-03-04T07:59:59.999999"),
    ("S1", "R1", "avenue", "Z1", 18, 60.0, 27, "2024-03-04T10:00:00"),
    ("S3", "R2", "street", "Z2", 30, 25.25, 45, "2024-03-04T19:59:59.500000"),
    ("S3", "R2", "street", "Z2", 5, 70.75, 7, "2024-03-04T23:59:59.999999"),
    ("S4", "R2", "street", "Z2", 10, 50.0, 15, "2024-03-05T00:00:00"),
    ("S4", "R2", "street", "Z2", 10, 50.0, 15, "2024-03-05T00:00:00"),
    ("S1", "R2", "street", "Z2", 16, 80.0, 24, "2024-03-05T00:30:00"),
    ("S2", "R3", "highway", None, 20, None, 30, "2024-03-05T06:59:59"),
]


def readings(spark):
    return spark.createDataFrame(GOLDEN_READINGS, READING_SCHEMA)


def landed(spark):
    rows = [
        (r[7][:10], r[3] if r[3] is not None else "None", f"event_{1709530000000 + i}.json", *r)
        for i, r in enumerate(GOLDEN_READINGS)
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)

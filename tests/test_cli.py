"""The command line runs the scheduled jobs end to end."""

from __future__ import annotations

import os
from roadpulse import cli
from roadpulse.plans import jobs


def test_jobs_skip_an_empty_raw_layer(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    assert cli.main(["refresh-daily", "--raw", f"{scratch}/empty", "--out", f"{scratch}/daily"]) == 0
    assert not os.path.exists(f"{scratch}/daily")

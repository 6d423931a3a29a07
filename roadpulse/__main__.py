"""Run a job: ``python -m roadpulse <job> [options]``."""

import sys

from roadpulse.cli import main

sys.exit(main())

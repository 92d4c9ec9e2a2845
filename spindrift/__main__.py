"""CLI entry point, also usable as a `spark-submit` script."""

import sys

from spindrift.cli import main

sys.exit(main())

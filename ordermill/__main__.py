"""CLI entry point, also used as the application script for `spark-submit`."""

import sys

from ordermill.cli import main

sys.exit(main())

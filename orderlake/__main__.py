"""Entry point for `python -m orderlake` and for spark-submit."""

import sys

from orderlake.cli import main

sys.exit(main())

"""CLI entry point for ``python -m tillwright`` and ``spark-submit tillwright/__main__.py``."""

import sys

from tillwright.cli import main

sys.exit(main())

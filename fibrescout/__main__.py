"""Entry point for ``python -m fibrescout`` and ``spark-submit``."""

import sys

from fibrescout.cli import main

sys.exit(main())

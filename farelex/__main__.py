"""Entry point for ``python -m farelex`` and for ``spark-submit``."""

import sys

from farelex.cli import main

sys.exit(main())

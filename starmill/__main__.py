"""Entry point for ``python -m starmill`` and for spark-submit."""

import sys

from starmill.cli import main

sys.exit(main())

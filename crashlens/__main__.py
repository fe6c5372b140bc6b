"""``python -m crashlens``: see ``crashlens.cli``."""

import sys

from crashlens.cli import main

sys.exit(main())

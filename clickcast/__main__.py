"""``python -m clickcast``: the command line of ``clickcast.cli``."""

import sys

from clickcast.cli import main

sys.exit(main())

"""CLI entry point for `python -m staylake`."""

import sys

from staylake.cli import main

sys.exit(main())

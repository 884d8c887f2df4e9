"""Entry point for ``python -m orderloom.llm`` and for ``spark-submit``."""

import sys

from orderloom.llm.cli import run_query

sys.exit(run_query())

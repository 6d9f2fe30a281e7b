"""CLI entry point. Run ``python -m hazemill``, or pass this file to ``spark-submit``."""

from hazemill.cli import main

raise SystemExit(main())

"""Entry point for ``python -m stopwise``."""

from stopwise.cli import main

raise SystemExit(main())

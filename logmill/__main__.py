"""Entry point for ``python -m logmill``."""

from logmill.cli import main

main()

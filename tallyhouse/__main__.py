"""Entry point for ``python -m tallyhouse``."""

from tallyhouse.cli import main

main()

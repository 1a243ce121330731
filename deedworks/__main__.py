"""Entry point for ``python -m deedworks``."""

from deedworks.cli import main

main()

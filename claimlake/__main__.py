"""CLI entry point: ``python -m claimlake`` or ``spark-submit claimlake/__main__.py``."""

from claimlake.cli import main

if __name__ == "__main__":
    main()

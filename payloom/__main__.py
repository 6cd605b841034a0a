"""CLI entry point for ``python -m payloom`` and ``spark-submit``."""

from payloom.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m forumpulse`` and ``spark-submit``."""

from forumpulse.cli import main

if __name__ == "__main__":
    main()

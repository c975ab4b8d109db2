"""CLI entry point for ``python -m modelwatch`` and ``spark-submit``."""

from modelwatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

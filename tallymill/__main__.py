"""CLI entry point. Run ``python -m tallymill`` or pass this file to ``spark-submit``."""

from tallymill.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point: run ``python -m ballotstar`` or pass this file to ``spark-submit``."""

from ballotstar.cli import main

if __name__ == "__main__":
    main()

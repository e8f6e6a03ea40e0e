"""Entry point for ``python -m navforge`` and ``spark-submit``."""

from navforge.cli import main

if __name__ == "__main__":
    main()

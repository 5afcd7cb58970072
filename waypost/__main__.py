"""Entry point for ``python -m waypost`` and ``spark-submit``."""

from waypost.cli import main

if __name__ == "__main__":
    main()

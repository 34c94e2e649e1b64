"""Entry point for ``python -m netclock`` and ``spark-submit``."""

from netclock.cli import main

if __name__ == "__main__":
    main()

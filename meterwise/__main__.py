"""Command-line entry point; also the application file for ``spark-submit``."""

from meterwise.cli import main

if __name__ == "__main__":
    main()

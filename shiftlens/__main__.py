"""Entry point for `python -m shiftlens` and for `spark-submit`."""

from shiftlens.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m lendwatch` and `spark-submit`."""

from lendwatch.cli import main

if __name__ == "__main__":
    main()

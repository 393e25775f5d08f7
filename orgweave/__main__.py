"""CLI entry point for `python -m orgweave` and `spark-submit`."""

from orgweave.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

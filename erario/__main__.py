"""CLI entry point for `python -m erario` and `spark-submit`."""

from erario.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

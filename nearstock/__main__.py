"""Entry point for ``python -m nearstock`` and ``spark-submit``."""

from nearstock.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

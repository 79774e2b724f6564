"""Entry point for `python -m shoalmesh` and for spark-submit."""

from shoalmesh.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

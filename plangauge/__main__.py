"""Entry point for ``python -m plangauge``. Run with ``--help`` for usage."""

from plangauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

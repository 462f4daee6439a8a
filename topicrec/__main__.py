"""CLI entry point for ``python -m topicrec`` and ``spark-submit``."""

from topicrec.cli import main

if __name__ == "__main__":
    main()

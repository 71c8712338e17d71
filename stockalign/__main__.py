"""Entry point for ``python -m stockalign`` and for spark-submit."""

from stockalign.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m crosstally`` and for ``spark-submit``."""

from crosstally.cli import main

if __name__ == "__main__":
    main()

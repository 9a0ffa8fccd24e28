"""Entry point for ``python -m medalshift`` and ``spark-submit``."""

from medalshift.cli import main

if __name__ == "__main__":
    main()

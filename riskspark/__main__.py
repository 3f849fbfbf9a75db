"""Entry point for ``python -m riskspark`` and ``spark-submit``."""

from riskspark.cli import main

if __name__ == "__main__":
    main()

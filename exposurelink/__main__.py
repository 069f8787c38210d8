"""Entry point for ``python -m exposurelink`` and for ``spark-submit``."""

from exposurelink.cli import main

if __name__ == "__main__":
    main()

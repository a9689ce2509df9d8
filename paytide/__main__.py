"""Run the CLI with ``python -m paytide`` or ``spark-submit``."""

from paytide.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m channelkpi`` and ``spark-submit``."""

from channelkpi.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m channelhouse`` and ``spark-submit``."""

from channelhouse.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point, also usable as the spark-submit application script."""

from peerscope.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for the corpus jobs; also serves as the spark-submit application script."""

from peerscope.llm.jobs import main

if __name__ == "__main__":
    main()

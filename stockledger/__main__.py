"""Command-line entry point."""

from stockledger.cli import main

if __name__ == "__main__":
    main()

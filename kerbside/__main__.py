"""Command-line entry point."""

from kerbside.cli import main

if __name__ == "__main__":
    main()

"""Command-line entry point."""

from titlebridge.cli import main

if __name__ == "__main__":
    main()

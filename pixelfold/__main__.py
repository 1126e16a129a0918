"""Command-line entry point."""

from pixelfold.cli import main

if __name__ == "__main__":
    main()

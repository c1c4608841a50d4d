"""CLI entry point: ``python -m tidetable <job> --input <folder> ...``."""

from tidetable.cli import main

if __name__ == "__main__":
    main()

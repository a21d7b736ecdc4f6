"""Entry point for ``python -m loreloom``."""

from loreloom.cli import main

if __name__ == "__main__":
    main()

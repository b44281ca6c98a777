"""Entry point for ``python -m matinee`` and for spark-submit."""

from matinee.cli import main

if __name__ == "__main__":
    main()

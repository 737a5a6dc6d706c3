"""Entry point for ``python -m tracklytics``. See `tracklytics.cli`."""

from tracklytics.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m phraselight` and spark-submit."""

from phraselight.cli import main

if __name__ == "__main__":
    main()

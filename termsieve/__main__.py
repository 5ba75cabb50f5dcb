"""Entry point for ``python -m termsieve`` and for ``spark-submit``."""

from termsieve.cli import main

if __name__ == "__main__":
    main()

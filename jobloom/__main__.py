"""Entry point for ``python -m jobloom`` and ``spark-submit jobloom/__main__.py``."""

from jobloom.cli import main

main()

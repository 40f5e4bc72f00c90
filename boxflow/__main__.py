"""``python -m boxflow``: see :mod:`boxflow.cli`."""

from boxflow.cli import main

main()

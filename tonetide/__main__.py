"""``python -m tonetide``: see :mod:`tonetide.cli`."""

import sys

from tonetide.cli import main

sys.exit(main())

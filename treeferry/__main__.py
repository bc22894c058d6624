import sys

from treeferry.cli import main

sys.exit(main())

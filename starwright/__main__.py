import sys

from starwright.cli import main

sys.exit(main())

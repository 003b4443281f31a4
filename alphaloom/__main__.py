import sys

from alphaloom.cli import main

sys.exit(main())

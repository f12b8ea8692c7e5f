import sys

from bidhouse.cli import main

sys.exit(main())

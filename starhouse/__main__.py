import sys

from starhouse.cli import main

sys.exit(main())

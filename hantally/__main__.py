import sys

from hantally.cli import main

sys.exit(main())

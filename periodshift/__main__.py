import sys

from periodshift.cli import main

sys.exit(main())

import sys

from hourledger.cli import main

sys.exit(main())

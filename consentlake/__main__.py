import sys

from consentlake.cli import main

sys.exit(main())

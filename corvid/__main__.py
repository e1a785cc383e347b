import sys

from corvid.cli import main

sys.exit(main())

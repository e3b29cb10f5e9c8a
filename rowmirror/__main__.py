import sys

from rowmirror.cli import main

sys.exit(main())

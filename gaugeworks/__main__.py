import sys

from gaugeworks.cli import main

sys.exit(main())

import sys

from railtempo.cli import main

sys.exit(main())

import sys

from pagesift.cli import main

sys.exit(main())

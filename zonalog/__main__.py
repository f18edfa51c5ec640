import sys

from zonalog.cli import main

sys.exit(main())

from tallyworks.cli import main

raise SystemExit(main())

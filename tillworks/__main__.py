from tillworks.cli import main

raise SystemExit(main())

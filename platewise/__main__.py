from platewise.cli import main

raise SystemExit(main())

from sheettrail.cli import main

raise SystemExit(main())

from sectionqc.cli import main

raise SystemExit(main())

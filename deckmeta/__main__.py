from deckmeta.cli import main

main()

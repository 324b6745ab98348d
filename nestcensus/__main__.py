from nestcensus.cli import main

main()

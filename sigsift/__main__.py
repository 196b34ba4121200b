from sigsift.cli import main

main()

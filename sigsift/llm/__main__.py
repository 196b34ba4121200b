from sigsift.llm.cli import main

main()

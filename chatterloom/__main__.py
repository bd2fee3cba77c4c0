from chatterloom.cli import main

main()

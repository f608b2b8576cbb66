from hourbank.cli import main

main()

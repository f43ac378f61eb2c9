from tallyflow.cli import main

main()

from stakewatch.cli import main

main()

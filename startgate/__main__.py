from startgate.cli import main

main()

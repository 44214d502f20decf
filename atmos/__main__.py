from atmos.cli import main

main()

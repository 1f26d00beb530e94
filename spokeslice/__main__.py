from spokeslice.cli import main

main()

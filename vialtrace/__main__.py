from vialtrace.cli import main

main()

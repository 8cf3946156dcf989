from wardhouse.cli import main

main()

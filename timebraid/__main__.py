from timebraid.cli import main

main()

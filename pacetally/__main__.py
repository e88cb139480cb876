from pacetally.cli import main

main()

from censario.cli import main

main()

from shopwire.cli import main

main()

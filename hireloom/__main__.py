from hireloom.cli import main

main()

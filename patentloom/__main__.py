from patentloom.cli import main

main()

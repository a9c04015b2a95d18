from rinkline.cli import main

main()

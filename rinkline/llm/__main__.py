from rinkline.cli import discover_jobs, build_parser, main
from rinkline.llm import jobs

main(parser=build_parser(discover_jobs([jobs]), "rinkline.llm"))

"""Entry point for `python -m millrace.llm`, which exposes the operators' queries as subcommands."""

from millrace.cli import main
from millrace.llm import queries

if __name__ == "__main__":
    main(offered=[getattr(queries, name) for name in queries.__all__])

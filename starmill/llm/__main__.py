"""Entry point for ``python -m starmill.llm``."""

from starmill.llm.cli import main

if __name__ == "__main__":
    main()

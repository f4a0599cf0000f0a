"""Entry point for `python -m cancelmart.llm` and spark-submit."""

from cancelmart.llm.cli import main

if __name__ == "__main__":
    main()

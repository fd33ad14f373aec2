"""Command-line entry point."""

from gustline.llm.cli import main

if __name__ == "__main__":
    main()

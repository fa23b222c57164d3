"""End-to-end batch jobs invoked by the CLI."""

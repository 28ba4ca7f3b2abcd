"""Named jobs: each reads source tables from a folder and returns or writes a result."""

"""Reading and writing warehouse tables and landed files."""

"""The warehouse jobs: serving views, analytics, loads and maintenance."""

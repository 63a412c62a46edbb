"""Jobs that update warehouse tables incrementally from change feeds."""

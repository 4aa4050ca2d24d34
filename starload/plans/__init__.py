"""End-to-end jobs: the warehouse tables, the full refresh and the partial reloads."""

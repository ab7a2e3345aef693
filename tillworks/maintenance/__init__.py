"""Jobs that modify warehouse tables. Each is safe to interrupt at any point and rerun."""

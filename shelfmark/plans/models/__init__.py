"""Jobs that train models on pricing history, store tables and past fixes."""

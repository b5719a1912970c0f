"""Small statistical models over the planning data. Each is fitted when its function is called."""

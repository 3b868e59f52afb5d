"""Jobs that modify a store. Each job commits its writes atomically."""

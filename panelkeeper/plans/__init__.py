"""Jobs that modify a warehouse. Each composes operators and controls the order of its writes."""

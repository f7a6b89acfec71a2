"""Native column expressions for dates, symbols and values."""

"""Statistical models for triaging data gaps and bad values."""

"""Raw source readers and table storage."""

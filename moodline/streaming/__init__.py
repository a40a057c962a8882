"""The prediction service as Structured Streaming jobs over an arriving request log."""

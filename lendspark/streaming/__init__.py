"""Structured Streaming jobs over the payment gateway feed."""

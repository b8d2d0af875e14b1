"""Readers with declared schemas, and writers that never damage what is already stored."""

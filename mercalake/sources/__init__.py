"""Readers with declared schemas for every input the warehouse consumes."""

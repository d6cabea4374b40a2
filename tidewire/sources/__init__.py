"""Readers: message topics (broker or landed envelope files, batch or stream), landed tables."""

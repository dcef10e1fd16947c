"""Operators that turn raw text into training data: filtering, deduplication, tokenising, packing, search."""

"""Shared test utilities: synthetic data builders, reference readers and assertions."""

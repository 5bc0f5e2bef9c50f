"""Models trained on the delay history."""

"""Reports on the network formed by the planned trips."""

"""Task form answers and the downstream cabinet and mitigation workflows."""

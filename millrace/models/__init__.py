"""Models trained on the shop's logs and reviews."""

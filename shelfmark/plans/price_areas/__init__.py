"""The priceArea collection and the store dimensions that it is built from."""

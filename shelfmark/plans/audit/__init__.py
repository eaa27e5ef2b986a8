"""The price-change audit feed and its target collection, priceChangeAudit."""

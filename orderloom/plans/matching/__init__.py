"""Record linkage for duplicate suppliers and cross-billed orders."""

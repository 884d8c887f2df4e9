"""The full reload: from the flat feed to suppliers, orders, order lines and invoices."""

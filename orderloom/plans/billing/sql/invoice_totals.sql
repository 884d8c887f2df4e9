SELECT inv_reference, sum(inv_amount)::DECIMAL(20, 0) AS invoice_total FROM po_invoices GROUP BY inv_reference
